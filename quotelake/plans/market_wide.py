"""Market-wide analytics: index, top movers, rankings and totals."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.operators import breadth, summaries
from quotelake.plans._sql import RATIOS
from quotelake.sources.inputs import Inputs


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts and an index chain-linked from median price ratios."""
    return breadth.market_index(Inputs(spark, data_dir).quotes())


MARKET_INDEX_SQL = f"""
    SELECT *, 100 * coalesce(product(median_ratio) OVER (ORDER BY data_pregao), 1) AS index_level
    FROM (SELECT data_pregao, count(*) FILTER (ratio > 1) AS advancers,
                 count(*) FILTER (ratio < 1) AS decliners, count(*) FILTER (ratio = 1) AS unchanged,
                 median(ratio) AS median_ratio
          FROM ({RATIOS}) GROUP BY ALL)
"""


def ticker_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta and correlation with the market."""
    return breadth.ticker_betas(Inputs(spark, data_dir).quotes())


TICKER_BETAS_SQL = f"""
    SELECT codneg, count(*) AS ratio_count,
           IF(min(market) < max(market), regr_slope(ratio, market), NULL) AS beta,
           IF(min(market) < max(market) AND min(ratio) < max(ratio), corr(ratio, market), NULL)
               AS correlation
    FROM (SELECT *, median(ratio) OVER (PARTITION BY data_pregao) AS market
          FROM ({RATIOS}) WHERE ratio IS NOT NULL)
    GROUP BY codneg HAVING count(*) >= 20
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading session."""
    return breadth.top_movers(Inputs(spark, data_dir).quotes())


DAILY_TOP_MOVERS_SQL = f"""
    SELECT data_pregao, IF(ratio > 1, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY data_pregao, direction
                              ORDER BY IF(ratio > 1, -ratio, ratio), codneg)::INT AS place,
           codneg, close_price, ratio AS price_ratio
    FROM ({RATIOS}) WHERE ratio != 1 QUALIFY place <= 10
"""


def monthly_liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank equity instruments by monthly traded value, with their cumulative market share."""
    return summaries.liquidity_ranking(Inputs(spark, data_dir).quotes())


MONTHLY_LIQUIDITY_RANKING_SQL = """
    SELECT *, row_number() OVER ranking AS place,
           (sum(total_voltot) OVER ranking)::DOUBLE
               / sum(total_voltot) OVER (PARTITION BY trade_month) AS cumulative_share
    FROM (SELECT date_trunc('month', data_pregao)::DATE AS trade_month, codisi,
                 sum(voltot)::DECIMAL(28, 2) AS total_voltot
          FROM (SELECT DISTINCT * FROM quotes)
          WHERE codbdi IN (2, 96) AND tpmerc IN (10, 20) AND voltot > 0
            AND codisi IS NOT NULL AND data_pregao IS NOT NULL
          GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY trade_month ORDER BY total_voltot DESC, codisi)
"""


def market_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading by year, market type and bulletin code, with subtotals and a grand total."""
    return summaries.segment_totals(Inputs(spark, data_dir).quotes())


MARKET_SEGMENT_TOTALS_SQL = f"""
    SELECT depth, trade_year, tpmerc, codbdi, descricao_tpmerc, descricao_codbdi,
           quote_count, ticker_count, total_totneg, total_voltot
    FROM (SELECT (3 - grouping(trade_year) - grouping(tpmerc) - grouping(codbdi))::INT AS depth,
                 trade_year, tpmerc, codbdi,
                 count(*) AS quote_count, count(DISTINCT codneg) AS ticker_count,
                 sum(totneg)::BIGINT AS total_totneg, sum(voltot)::DECIMAL(28, 2) AS total_voltot
          FROM (SELECT *, year(data_pregao)::INT AS trade_year FROM quotes)
          GROUP BY ROLLUP (trade_year, tpmerc, codbdi))
    LEFT JOIN {MARKET_TYPES.relation} USING (tpmerc)
    LEFT JOIN {BULLETIN_CODES.relation} USING (codbdi)
"""
