"""The security master: one row per ISIN with its latest attributes and ticker and name histories.

Masters follow `quotelake.schema.MASTER_SCHEMA`. Merging two masters is equivalent to building one
from both sets of quotes, so an incremental refresh never has to reread historical quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.ordering import ascending, nulls_last_key
from quotelake.functions.tickers import has_equity_format, has_valid_format, ticker_root
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.operators.ranking import with_row_number
from quotelake.schema import MASTER_COLUMNS
from quotelake.workspace import checkpoint

# The delimiter between history entries, and the specification substring that identifies shares.
SEPARATOR = " | "
SHARE_MARKER = "ACÕES"

MASTER_ORDER = ("ultimo_ticker", "codisi")
LATEST_COLUMNS = ("ultimo_ticker", "ultimo_nome", "ultima_especificacao")


def build_master(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the security master from quotes, optionally one per group of the `by` columns."""
    return _aggregate_master(
        _aggregate_identities(quotes, by),
        by,
        F.collect_set("ultimo_ticker"),
        F.collect_set("ultimo_nome"),
    )


def merge_masters(masters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge a union of masters into one covering all their quotes. Duplicates have no effect."""
    tickers, names = (
        F.array_distinct(F.flatten(F.collect_list(name)))
        for name in ("ticker_list", "name_list")
    )
    return _aggregate_master(masters, by, tickers, names)


def format_master_listing(master: DataFrame) -> DataFrame:
    """Select the six user-facing columns, sorted by latest ticker and ISIN."""
    return master.select(*MASTER_COLUMNS).orderBy(ascending(*MASTER_ORDER))


def master_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows added or changed by merging the `updates` master into `existing`."""
    affected = existing.select(updates.columns).join(updates, "codisi", "left_semi")
    before = affected.select("codisi", F.struct(*MASTER_COLUMNS).alias("before"))
    return (
        merge_masters(affected.unionByName(updates))
        .join(before, "codisi", "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*MASTER_COLUMNS)))
        .selectExpr(
            *MASTER_COLUMNS,
            "IF(before IS NULL, 'added', 'changed') AS change_kind",
            "before.ultimo_ticker AS previous_ticker",
        )
    )


def year_end_masters(quotes: DataFrame) -> DataFrame:
    """Build a year-end master snapshot for each year with quotes, keyed by ``snapshot_year``.

    Each year is aggregated once; only those aggregates are replicated into later snapshots.
    """
    dated_quotes = quotes.filter("data_pregao IS NOT NULL").withColumn(
        "year", F.year("data_pregao")
    )
    years = dated_quotes.select("year").distinct().agg(F.collect_list("year")).scalar()
    replicated = (
        build_master(dated_quotes, by=["year"])
        .withColumn("years", years)
        .withColumn("snapshot_year", F.explode("years"))
        .filter("snapshot_year >= year")
    )
    return merge_masters(replicated, by=["snapshot_year"]).select(
        "snapshot_year", *MASTER_COLUMNS
    )


def current_tickers(master: DataFrame, marker: str | None = None) -> DataFrame:
    """Return the distinct latest tickers, numbered in sort order.

    If `marker` is set, include only those whose latest specification contains it.
    """
    if marker is not None:
        master = master.filter(F.col("ultima_especificacao").contains(marker))
    tickers = master.select("ultimo_ticker").dropna().distinct()
    return with_row_number(tickers, ["ultimo_ticker"], "list_position")


def explode_ticker_history(master: DataFrame) -> DataFrame:
    """Explode the ticker histories into one ``codisi, codneg`` row per entry."""
    return master.select("codisi", F.explode("ticker_list").alias("codneg"))


def ticker_entries_from_quotes(quotes: DataFrame) -> DataFrame:
    """Derive the `explode_ticker_history` rows from quotes without collecting history arrays."""
    return quotes.select("codisi", "codneg").dropna().distinct()


def valid_ticker_entries(master: DataFrame) -> DataFrame:
    """Return the `explode_ticker_history` rows with a valid ticker format, for company lookups."""
    return explode_ticker_history(master).filter(has_valid_format(F.col("codneg")))


def ticker_directory(quotes: DataFrame) -> DataFrame:
    """List every ticker history entry with the ticker root and flags used in company lookups."""
    identities = checkpoint(_aggregate_identities(quotes))
    latest = identities.groupBy("codisi").agg(
        _latest_attributes()["ultimo_ticker"].alias("ultimo_ticker")
    )
    entries = (
        identities.selectExpr("codisi", "ultimo_ticker AS codneg").dropna().distinct()
    )
    ticker = F.col("codneg")
    return entries.join(as_skew_join_lookup(latest), "codisi").select(
        "codisi",
        "codneg",
        ticker_root(ticker).alias("ticker_root"),
        has_valid_format(ticker).alias("valid_shape"),
        has_equity_format(ticker).alias("equity_shape"),
        F.expr("codneg <=> ultimo_ticker AS is_latest"),
    )


def _aggregate_identities(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest quote date per ISIN, ticker, name and specification.

    Grouping by all four reduces skew by distributing a high-volume ISIN across its tickers. The
    subsequent per-ISIN aggregation then receives about as much data as one master row.
    """
    return (
        quotes.filter("codisi IS NOT NULL")
        .groupBy(*by, "codisi", "codneg", "nomres", "especi")
        .agg(F.max("data_pregao"))
        .toDF(*by, "codisi", *LATEST_COLUMNS, "latest_date")
    )


def _latest_attributes() -> Column:
    """Select the latest quote's attributes, breaking ties in ascending text order, nulls last."""
    sort_key = nulls_last_key("-unix_date(latest_date)", *LATEST_COLUMNS)
    return F.min_by(F.struct(*LATEST_COLUMNS, "latest_date"), sort_key)


def _aggregate_master(
    df: DataFrame, by: Sequence[str], tickers: Column, names: Column
) -> DataFrame:
    return (
        df.groupBy(*by, "codisi")
        .agg(
            _latest_attributes().alias("latest"),
            F.sort_array(tickers).alias("ticker_list"),
            F.sort_array(names).alias("name_list"),
        )
        .selectExpr(
            *by,
            "codisi",
            *(f"latest.{name}" for name in LATEST_COLUMNS),
            f"array_join(ticker_list, '{SEPARATOR}') AS tickers_historicos",
            f"array_join(name_list, '{SEPARATOR}') AS nomes_historicos",
            "latest.latest_date",
            "ticker_list",
            "name_list",
        )
    )
