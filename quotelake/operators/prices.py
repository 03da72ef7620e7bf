"""Per-ticker price series: returns, OHLC bars, indicators and drawdowns."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.codes import ODD_LOT, SPOT
from quotelake.functions.ordering import exact_fraction_key
from quotelake.functions.predicates import has_valid_close, all_not_null
from quotelake.operators.sessions import (
    date_ordered_window,
    daily_closes,
    price_ratio,
    spot_quotes,
)
from quotelake.operators.versions import greatest_row

SESSIONS_PER_YEAR = 252


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute simple and log returns between each ticker's consecutive closes."""
    ticker_window = date_ordered_window("codneg")
    ratio = price_ratio("close_price", "previous_close")
    return (
        daily_closes(quotes)
        .withColumn("previous_date", F.lag("data_pregao").over(ticker_window))
        .withColumn("previous_close", F.lag("close_price").over(ticker_window))
        .withColumns({"simple_return": ratio - 1, "log_return": F.log(ratio)})
        .drop("previous_close")
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Compute monthly OHLC and turnover per ticker, after deduplicating to one spot quote a day."""
    key_cols = ("codneg", "data_pregao")
    order_cols = ("preult", "voltot", "quatot", "preabe", "premax", "premin")
    valid_quotes = (
        spot_quotes(quotes).filter(has_valid_close()).select(*key_cols, *order_cols)
    )
    return (
        greatest_row(valid_quotes, key_cols, order_cols)
        .groupBy("codneg", F.trunc("data_pregao", "month").alias("trade_month"))
        .agg(
            F.min_by("preabe", "data_pregao").alias("open_price"),
            F.max("premax").alias("high_price"),
            F.min("premin").alias("low_price"),
            F.max_by("preult", "data_pregao").alias("close_price"),
            F.expr("sum(CAST(quatot AS decimal(38, 0))) AS total_quatot"),
            F.sum("voltot").alias("total_voltot"),
            F.count("*").alias("session_count"),
        )
    )


def rolling_indicators(
    quotes: DataFrame, span: int = 20, high_span: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Compute each ticker's moving average, annualized volatility, EMA and rolling high.

    The rolling high uses a period of `high_span` closes; the other indicators use `span`.
    """
    if span < 2 or high_span < 1:
        raise ValueError("span must be at least 2 and high_span at least 1")
    ticker_window = date_ordered_window("codneg")
    rolling_window = ticker_window.rowsBetween(1 - span, 0)
    close_no = F.col("close_no")
    close = F.col("close")
    volatility = F.stddev_samp("log_return").over(rolling_window) * math.sqrt(
        SESSIONS_PER_YEAR
    )
    closes = (
        daily_closes(quotes)
        .withColumn("close", F.expr("double(close_price)"))
        .withColumn("close_no", F.row_number().over(ticker_window))
        .withColumn("log_return", F.log(close / F.lag(close).over(ticker_window)))
        .select(
            "*",
            F.when(close_no >= span, F.avg(close).over(rolling_window)).alias("mean"),
            F.when(close_no > span, volatility).alias("volatility"),
        )
    )
    return _with_ema(_with_rolling_high(closes, high_span), span).selectExpr(
        "codneg",
        "data_pregao",
        f"mean AS mean_{span}",
        f"volatility AS volatility_{span}",
        f"ema AS ema_{span}",
        f"high AS high_{high_span}",
    )


def max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    drawdown_key = exact_fraction_key("close_price", "peak").alias("depth")
    trough = F.min(F.struct(drawdown_key, "data_pregao", "close_price", "peak"))
    has_drawdown = "trough.close_price < trough.peak"
    has_recovered = "data_pregao > trough.data_pregao AND close_price >= trough.peak"

    def find_first_date(condition: str) -> Column:
        return F.expr(f"min(IF({has_drawdown} AND {condition}, data_pregao, NULL))")

    return (
        daily_closes(quotes)
        .withColumn("peak", F.max("close_price").over(date_ordered_window("codneg")))
        .withColumn("trough", trough.over(Window.partitionBy("codneg")))
        .groupBy("codneg")
        .agg(
            (1 - F.min(price_ratio("close_price", "peak"))).alias("max_drawdown"),
            find_first_date("close_price = trough.peak").alias("peak_date"),
            find_first_date("data_pregao = trough.data_pregao").alias("trough_date"),
            find_first_date(has_recovered).alias("recovery_date"),
        )
    )


def odd_lot_premium(quotes: DataFrame) -> DataFrame:
    """Compare odd-lot closes with round-lot closes per ticker and month."""
    base_ticker = (
        f"IF(tpmerc = {SPOT}, codneg, left(codneg, length(codneg) - 1)) AS codneg"
    )
    ratio = price_ratio("odd_close", "round_close")
    return (
        quotes.filter(all_not_null("codneg", "data_pregao") & has_valid_close())
        .filter(f"tpmerc = {SPOT} OR (tpmerc = {ODD_LOT} AND endswith(codneg, 'F'))")
        .groupBy(F.expr(base_ticker), "data_pregao")
        .agg(
            F.expr(f"max(IF(tpmerc = {SPOT}, preult, NULL)) AS round_close"),
            F.expr(f"max(IF(tpmerc = {ODD_LOT}, preult, NULL)) AS odd_close"),
        )
        .filter(all_not_null("round_close", "odd_close"))
        .groupBy("codneg", F.trunc("data_pregao", "month").alias("trade_month"))
        .agg(
            F.count("*").alias("paired_sessions"),
            F.expr("count_if(odd_close > round_close) AS dearer_sessions"),
            F.avg(ratio).alias("mean_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )


def _with_rolling_high(closes: DataFrame, span: int) -> DataFrame:
    """Add ``high``, the rolling maximum of the last `span` closes.

    Spark recomputes a sliding frame for every row. Combining the maxima of shorter frames cuts the
    cost per row from `span` steps to about ``2 * sqrt(span)``.
    """
    window = date_ordered_window("codneg")
    frame_size = math.isqrt(span)
    short_high = F.max("close_price").over(window.rowsBetween(1 - frame_size, 0))
    offsets = [*range(frame_size, span - frame_size, frame_size), span - frame_size]
    high = F.greatest(
        "short_high", *(F.lag("short_high", offset).over(window) for offset in offsets)
    )
    return closes.withColumn("short_high", short_high).withColumn("high", high)


def _with_ema(closes: DataFrame, span: int) -> DataFrame:
    """Add ``ema``, the exponential moving average seeded with the first close.

    The recurrence is unrolled into a running sum of closes scaled by increasing powers of
    1 / decay. To avoid overflow, the sum restarts in blocks over which those powers grow by 1e150,
    and each block carries over the previous block's contribution. Older blocks contribute far less
    than double precision can represent.
    """
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = int(-150 / math.log10(decay))
    block_sum = F.sum(F.expr(f"IF(close_no = 1, 1D, {alpha}D) * close / fade"))
    block_end_value = F.expr(f"IF(close_no % {block_size} = 0, own_part, NULL)")
    preceding_window = date_ordered_window("codneg").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        closes.selectExpr(
            "*",
            f"(close_no - 1) DIV {block_size} AS block",
            f"pow({decay}D, (close_no - 1) % {block_size} + 1) AS fade",
        )
        .withColumn(
            "own_part",
            block_sum.over(date_ordered_window("codneg", "block")) * F.col("fade"),
        )
        .withColumn(
            "carried", F.last(block_end_value, ignorenulls=True).over(preceding_window)
        )
        .withColumn("ema", F.expr("own_part + coalesce(carried, 0) * fade"))
    )
