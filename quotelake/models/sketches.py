"""Approximate distinct counts and quantiles using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.predicates import has_key, all_not_null
from quotelake.schema import VALUE_TYPE

TICKER_SKETCH_SCHEMA = "tpmerc int, trade_month date, sketch binary"

# 2**14 HLL registers give a standard error of 0.8%. A KLL sketch of this size has a rank error of
# less than 0.1%.
_HLL_BITS = 14
_KLL_SIZE = 4096


def build_monthly_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the tickers in each market and month."""
    return (
        quotes.filter(has_key())
        .withColumn("trade_month", F.trunc("data_pregao", "month"))
        # HLL sketches ignore empty strings, so hash the ticker to count them too.
        .select("tpmerc", "trade_month", F.xxhash64("codneg").alias("id"))
        .groupBy("tpmerc", "trade_month")
        .agg(F.hll_sketch_agg("id", _HLL_BITS).alias("sketch"))
    )


def estimate_distinct_tickers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct tickers per market at 'month', 'year' and 'all' grain."""
    periods = "'month', trade_month, 'year', trunc(trade_month, 'year'), 'all', NULL"
    return (
        sketches.selectExpr(
            "tpmerc", "sketch", f"stack(3, {periods}) AS (grain, period_start)"
        )
        .groupBy("tpmerc", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ticker_estimate"))
    )


def approx_traded_value_quantiles(
    quotes: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate traded value percentiles per year and market.

    The sketch stores integer cents, so each estimate exactly matches a value in the input.
    """
    ranks = F.array(*(F.lit(percent / 100) for percent in percents))
    sketch = F.kll_sketch_agg_bigint(F.expr("bigint(voltot * 100)"), _KLL_SIZE)
    estimates = F.map_from_arrays(F.lit(list(percents)), "cents")
    return (
        quotes.filter(all_not_null("data_pregao", "tpmerc", "voltot"))
        .groupBy(F.year("data_pregao").alias("trade_year"), "tpmerc")
        .agg(
            F.count("*").alias("quote_count"),
            F.kll_sketch_get_quantile_bigint(sketch, ranks).alias("cents"),
        )
        .select("*", F.explode(estimates).alias("pct", "estimate"))
        .withColumn("voltot_estimate", F.expr(f"CAST(estimate * 0.01 AS {VALUE_TYPE})"))
        .select("trade_year", "tpmerc", "pct", "quote_count", "voltot_estimate")
    )
