"""Price series for every ticker."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import prices, sessions
from quotelake.plans._sql import CLOSES, HAS_KEY, VALID_CLOSE
from quotelake.sources.inputs import Inputs


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned daily closing prices with simple and log returns."""
    return prices.daily_returns(Inputs(spark, data_dir).quotes())


DAILY_RETURNS_SQL = f"""
    SELECT *, lag(data_pregao) OVER ticker AS previous_date,
           close_price::DOUBLE / lag(close_price::DOUBLE) OVER ticker - 1 AS simple_return,
           ln(close_price::DOUBLE / lag(close_price::DOUBLE) OVER ticker) AS log_return
    FROM ({CLOSES}) WINDOW ticker AS (PARTITION BY codneg ORDER BY data_pregao)
"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spot quotes into monthly OHLC bars with volume and traded value."""
    return prices.monthly_bars(Inputs(spark, data_dir).quotes())


MONTHLY_BARS_SQL = f"""
    SELECT codneg, date_trunc('month', data_pregao)::DATE AS trade_month,
           first(preabe ORDER BY data_pregao) AS open_price, max(premax) AS high_price,
           min(premin) AS low_price, last(preult ORDER BY data_pregao) AS close_price,
           sum(quatot)::DECIMAL(38, 0) AS total_quatot, sum(voltot)::DECIMAL(28, 2) AS total_voltot,
           count(*) AS session_count
    FROM (FROM quotes WHERE tpmerc = 10 AND {HAS_KEY} AND {VALID_CLOSE}
          QUALIFY 1 = row_number() OVER (
              PARTITION BY codneg, data_pregao
              ORDER BY preult DESC, voltot DESC, quatot DESC, preabe DESC, premax DESC, premin DESC
          ))
    GROUP BY ALL
"""


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling volatility and the 252-session high for each close."""
    return prices.rolling_indicators(Inputs(spark, data_dir).quotes())


ROLLING_INDICATORS_SQL = f"""
    SELECT codneg, data_pregao,
           IF(count(*) OVER recent = 20, avg(close_price::DOUBLE) OVER recent, NULL) AS mean_20,
           IF(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent, NULL)
               * sqrt(252) AS volatility_20,
           list_reduce(list(close_price::DOUBLE) OVER ticker,
                       lambda ema, price: price * 2 / 21 + ema * 19 / 21) AS ema_20,
           max(close_price) OVER (ticker ROWS 251 PRECEDING) AS high_252
    FROM ({DAILY_RETURNS_SQL})
    WINDOW ticker AS (PARTITION BY codneg ORDER BY data_pregao),
           recent AS (PARTITION BY codneg ORDER BY data_pregao ROWS 19 PRECEDING)
"""


def filled_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to a common trading calendar and forward-fill missing closing prices."""
    return sessions.filled_closes(Inputs(spark, data_dir).quotes())


FILLED_CLOSE_PANEL_SQL = f"""
    WITH closes AS (SELECT *, dense_rank() OVER (ORDER BY data_pregao) AS n FROM ({CLOSES})),
    grid AS (
        FROM (SELECT codneg, min(n) AS since, max(n) AS till FROM closes GROUP BY ALL)
        JOIN (SELECT DISTINCT data_pregao, n FROM closes) ON n BETWEEN since AND till
    )
    SELECT grid.codneg, grid.data_pregao, close_price, closes.data_pregao AS close_date,
           grid.n - closes.n AS stale_sessions
    FROM grid ASOF JOIN closes ON closes.codneg = grid.codneg AND closes.n <= grid.n
"""


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return prices.max_drawdowns(Inputs(spark, data_dir).quotes())


MAX_DRAWDOWNS_SQL = f"""
    WITH closes AS (
        SELECT *, max(close_price) OVER (PARTITION BY codneg ORDER BY data_pregao) AS peak,
               (close_price * 100)::DOUBLE / (peak * 100)::DOUBLE AS fraction
        FROM ({CLOSES})
    ), troughs AS (
        FROM closes WHERE fraction < 1
        QUALIFY row_number() OVER (PARTITION BY codneg ORDER BY fraction, data_pregao) = 1
    )
    SELECT codneg, coalesce(1 - t.fraction, 0) AS max_drawdown,
           min(c.data_pregao) FILTER (c.close_price = t.peak) AS peak_date,
           t.data_pregao AS trough_date,
           min(c.data_pregao) FILTER (c.data_pregao > t.data_pregao AND c.close_price >= t.peak)
               AS recovery_date
    FROM closes c LEFT JOIN troughs t USING (codneg) GROUP BY ALL
"""


def odd_lot_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare odd-lot and round-lot closing prices by ticker and month."""
    return prices.odd_lot_premium(Inputs(spark, data_dir).quotes())


ODD_LOT_PREMIUM_SQL = f"""
    SELECT codneg, date_trunc('month', data_pregao)::DATE AS trade_month,
           count(*) AS paired_sessions, count(*) FILTER (odd_close > close_price) dearer_sessions,
           avg(odd_close::DOUBLE / close_price) AS mean_ratio,
           max(odd_close::DOUBLE / close_price) AS max_ratio
    FROM ({CLOSES})
    JOIN (SELECT codneg AS odd_ticker, data_pregao AS odd_date, max(preult) AS odd_close
          FROM quotes WHERE tpmerc = 20 AND {VALID_CLOSE} GROUP BY ALL)
      ON odd_ticker = codneg || 'F' AND odd_date = data_pregao
    GROUP BY ALL
"""
