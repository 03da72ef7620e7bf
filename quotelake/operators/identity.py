"""Relationships between tickers, names and ISINs over time.

Quotes are aggregated to one row per key and date before applying window functions, so window
partition size is bounded by the number of days in the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.codes import SPOT
from quotelake.functions.predicates import all_not_null
from quotelake.operators.graph import connected_components, resolve_terminal_nodes
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.workspace import stage


def infer_missing_isins(quotes: DataFrame) -> DataFrame:
    """Propose the last known ISIN for each ticker and date that has quotes with a null ISIN."""
    ticker_window = Window.partitionBy("codneg").orderBy("data_pregao")
    known_isin_date = F.when(all_not_null("isin"), F.col("data_pregao"))
    return (
        quotes.filter(all_not_null("codneg", "data_pregao"))
        .groupBy("codneg", "data_pregao")
        .agg(
            F.expr("count_if(codisi IS NULL) AS missing_count"),
            F.min("codisi").alias("isin"),
        )
        .select(
            "codneg",
            "data_pregao",
            "missing_count",
            F.last("isin", ignorenulls=True).over(ticker_window).alias("proposed_isin"),
            F.max(known_isin_date).over(ticker_window).alias("source_date"),
        )
        .filter("missing_count > 0")
    )


def identity_periods(quotes: DataFrame) -> DataFrame:
    """Build validity periods (SCD Type 2) for each ISIN's spot ticker and, separately, its name."""
    window = Window.partitionBy("codisi", "field_name").orderBy("data_pregao")
    prev_value = F.lag("field_value").over(window)
    next_value = F.lead("field_value").over(window)
    period_start = F.when(F.expr("starts_run"), F.col("data_pregao"))
    return (
        quotes.filter(f"tpmerc = {SPOT}")
        .filter(all_not_null("codisi", "data_pregao"))
        .groupBy("codisi", "data_pregao")
        .agg(F.min("codneg").alias("codneg"), F.min("nomres").alias("nomres"))
        .unpivot(
            ["codisi", "data_pregao"], ["codneg", "nomres"], "field_name", "field_value"
        )
        .filter(all_not_null("field_value"))
        .select(
            "*",
            (~prev_value.eqNullSafe(F.col("field_value"))).alias("starts_run"),
            (~next_value.eqNullSafe(F.col("field_value"))).alias("ends_run"),
            F.lead("data_pregao").over(window).alias("valid_until"),
        )
        .filter("starts_run OR ends_run")
        .withColumn("valid_from", F.max(period_start).over(window))
        .filter("ends_run")
        .withColumnRenamed("data_pregao", "last_seen")
        .select(
            "codisi",
            "field_name",
            "field_value",
            "valid_from",
            "last_seen",
            "valid_until",
        )
    )


def reused_tickers(quotes: DataFrame) -> DataFrame:
    """For tickers used by multiple ISINs, return each ISIN's date range and flag overlaps."""
    spans = stage(
        quotes.filter(all_not_null("codneg", "codisi", "data_pregao"))
        .groupBy("codneg", "codisi")
        .agg(
            F.min("data_pregao").alias("first_date"),
            F.max("data_pregao").alias("last_date"),
            F.count_distinct("data_pregao").alias("session_count"),
        )
    )
    # Group spans by start date to bound the window size, however many ISINs a ticker has.
    ticker_window = Window.partitionBy("codneg").orderBy("first_date")
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    has_overlap = (
        (F.col("starts") > 1)
        | (F.max("reach").over(preceding_window) >= F.col("first_date"))
        | (F.lead("first_date").over(ticker_window) <= F.col("reach"))
    )
    start_dates = (
        spans.groupBy("codneg", "first_date")
        .agg(F.count("*").alias("starts"), F.max("last_date").alias("reach"))
        .withColumn("is_concurrent", has_overlap.eqNullSafe(True))
        .withColumn("isin_count", F.sum("starts").over(Window.partitionBy("codneg")))
        .filter("isin_count > 1")
    )
    return spans.join(start_dates, ["codneg", "first_date"]).select(
        *spans.columns, "is_concurrent"
    )


def build_isin_lineages(quotes: DataFrame) -> DataFrame:
    """Group ISINs transitively linked by shared spot tickers, keyed by the smallest ISIN."""
    pairs = _spot_pairs(quotes)
    # Linking each ISIN to one anchor per ticker yields the same components as linking all pairs.
    anchors = pairs.groupBy("codneg").agg(F.min("codisi").alias("anchor"))
    edges = pairs.join(as_skew_join_lookup(anchors), "codneg")
    components = connected_components(edges.selectExpr("codisi AS a", "anchor AS b"))
    members = stage(
        edges.groupBy("codisi")
        .agg(F.expr("count_if(anchor = codisi) AS anchored_tickers"))
        .join(components.withColumnRenamed("node", "codisi"), "codisi", "left")
        .withColumn("lineage_id", F.coalesce("component", "codisi"))
    )
    lineage_counts = members.groupBy("lineage_id").agg(
        F.count("*").alias("isin_count"),
        F.sum("anchored_tickers").alias("ticker_count"),
    )
    return members.join(as_skew_join_lookup(lineage_counts), "lineage_id").select(
        "codisi", "lineage_id", "isin_count", "ticker_count"
    )


def ticker_successors(quotes: DataFrame) -> DataFrame:
    """Resolve each spot ticker to its final successor.

    A ticker's direct successor is the latest ticker of its latest ISIN.
    """
    pairs = _spot_pairs(quotes)

    def get_latest(column: str, key: str) -> DataFrame:
        latest_expr = (
            f"min_by({column}, struct(-unix_date(last_date), {column})) AS {column}"
        )
        return pairs.groupBy(key).agg(F.expr(latest_expr))

    latest_tickers = get_latest("codneg", key="codisi").toDF("codisi", "target")
    tickers = stage(
        get_latest("codisi", key="codneg").join(
            as_skew_join_lookup(latest_tickers), "codisi"
        )
    )
    successors = resolve_terminal_nodes(
        tickers.filter("target != codneg").withColumnRenamed("codneg", "node")
    )
    current_isins = tickers.selectExpr(
        "codneg AS current_ticker", "codisi AS current_isin"
    )
    return (
        tickers.select("codneg")
        .join(successors.withColumnRenamed("node", "codneg"), "codneg", "left")
        .withColumn("current_ticker", F.coalesce("target", "codneg"))
        .join(current_isins, "current_ticker")
        .selectExpr(
            "codneg", "current_ticker", "current_isin", "coalesce(hops, 0) AS hop_count"
        )
    )


def listings_by_month(quotes: DataFrame) -> DataFrame:
    """Count the ISINs traded, first seen, last seen and listed in each month."""
    isin_window = "OVER (PARTITION BY codisi)"
    return (
        quotes.filter(all_not_null("codisi", "data_pregao"))
        .selectExpr("codisi", "trunc(data_pregao, 'month') AS trade_month")
        .distinct()
        .selectExpr(
            "trade_month",
            f"trade_month = min(trade_month) {isin_window} AS enters",
            f"trade_month = max(trade_month) {isin_window} AS leaves",
        )
        .groupBy("trade_month")
        .agg(
            F.count("*").alias("traded_count"),
            F.count_if("enters").alias("entered_count"),
            F.count_if("leaves").alias("left_count"),
        )
        # The unpartitioned window is safe because its input has only one row per month.
        .withColumn(
            "listed_count",
            F.expr(
                "sum(entered_count - left_count) OVER (ORDER BY trade_month) + left_count"
            ),
        )
    )


def _spot_pairs(quotes: DataFrame) -> DataFrame:
    """Return each distinct spot-market ISIN and ticker pair with its latest quote date."""
    return stage(
        quotes.filter(f"tpmerc = {SPOT}")
        .filter(all_not_null("codisi", "codneg", "data_pregao"))
        .groupBy("codisi", "codneg")
        .agg(F.max("data_pregao").alias("last_date"))
    )
