"""Streaming jobs that maintain quote tables from the update feed.

Each merge keeps the latest version, so out-of-order and duplicate updates do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.predicates import has_key
from quotelake.lake import QUOTE_SORT_COLUMNS, Lake
from quotelake.operators.versions import RECEIPT_ORDER, greatest_row, winning_updates
from quotelake.schema import PRICE_TYPE, UPDATE_SCHEMA, VALUE_TYPE, VALUE_TOTAL_TYPE
from quotelake.sources.partitioning import BY_BATCH, BY_DAY
from quotelake.streaming.base import StreamJob
from quotelake.workspace import checkpoint


class QuoteUpsert(StreamJob):
    """Upserts the last received version of each quote and quarantines updates missing a key."""

    name = "quote_upsert"

    def __init__(self, lake: Lake):
        super().__init__(
            lake, lake.table("feed_quotes", UPDATE_SCHEMA, BY_DAY, QUOTE_SORT_COLUMNS)
        )
        self.quarantine = lake.table("quarantine/keyless_feed", UPDATE_SCHEMA, BY_BATCH)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.put(batch_id, batch_df.filter(~has_key()))
        self.output.merge(batch_df.filter(has_key()), winning_updates)


class SessionTotals(StreamJob):
    """Maintains totals per trading session and market. Corrections replace the original quotes."""

    name = "session_totals"

    def __init__(self, lake: Lake):
        totals_schema = (
            "data_pregao date, tpmerc int, quote_count bigint, total_totneg bigint, "
            f"total_voltot {VALUE_TOTAL_TYPE}"
        )
        contributions_schema = (
            "data_pregao date, codneg string, tpmerc int, prazot int, received_at timestamp, "
            f"update_id bigint, totneg int, voltot {VALUE_TYPE}"
        )
        super().__init__(lake, lake.table("session_totals", totals_schema))
        self.contributions = lake.table(
            "state/session_contributions", contributions_schema, BY_DAY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_key()).select(self.contributions.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.contributions.merge(batch_df, winning_updates)
        affected_partitions = self.contributions.partitions_of(batch_df)
        new_totals = (
            self.contributions.read_partitions(affected_partitions)
            .groupBy("data_pregao", "tpmerc")
            .agg(
                F.count("*").alias("quote_count"),
                F.sum("totneg").alias("total_totneg"),
                F.sum("voltot").alias("total_voltot"),
            )
        )
        # The output has one row per session and market, so a full rewrite is cheap.
        is_affected = self.contributions.falls_in(affected_partitions)
        self.output.rewrite(
            lambda totals: totals.filter(~is_affected).unionByName(new_totals)
        )


class LatestQuoteSnapshot(StreamJob):
    """Maintains the latest session's close, bid and ask for each ticker and market."""

    name = "latest_quotes"
    output_mode = "update"

    def __init__(self, lake: Lake):
        schema = (
            f"codneg string, tpmerc int, data_pregao date, preult {PRICE_TYPE}, preofc {PRICE_TYPE}, "
            f"preofv {PRICE_TYPE}, update_id bigint, received_at timestamp"
        )
        table = lake.keyed_table(
            "latest_quotes", schema, "codneg", ("codneg", "tpmerc")
        )
        super().__init__(lake, table)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _get_latest_per_ticker(
            stream.filter(has_key()).select(self.output.columns)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(checkpoint(batch_df), _get_latest_per_ticker)


def _get_latest_per_ticker(updates: DataFrame) -> DataFrame:
    return greatest_row(updates, ["codneg", "tpmerc"], ["data_pregao", *RECEIPT_ORDER])
