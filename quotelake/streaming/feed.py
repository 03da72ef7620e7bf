"""Streaming jobs that detect duplicate deliveries, no matter how late they arrive.

Each micro-batch is recorded in a receipts table. A duplicate has the same ``received_at`` as the
original, so receipt lookups are pruned to the day partitions and hours present in the micro-batch.
Receipts include the batch ID, so replaying a micro-batch only appends identical rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.tickers import normalize_tickers
from quotelake.lake import Lake
from quotelake.schema import PRICE_TYPE, VALUE_TYPE
from quotelake.sources.partitioning import BY_BATCH, DatePartitioning
from quotelake.sources.table import Table
from quotelake.streaming.base import StreamJob
from quotelake.workspace import checkpoint, stage

# Salt the join key into this many buckets to reduce skew from popular tickers.
_WATCHLIST_SALT_BUCKETS = 16


def _utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


_UTC_HOUR = "timestamp_seconds(floor(unix_seconds(received_at) / 3600) * 3600)"
_BY_RECEIPT_DAY = DatePartitioning("receipt_day", _utc_date("hour_start"), daily=True)


def _receipt_table(lake: Lake, name: str, *columns: str) -> Table:
    schema = ", ".join(
        ["hour_start timestamp", "update_id bigint", *columns, "batch_id bigint"]
    )
    # Also store the hour as an integer, so Parquet statistics can be used to skip files and pages.
    return lake.table(
        name, f"{schema}, hour_no bigint", _BY_RECEIPT_DAY, sort_by=("hour_no",)
    )


def _record_receipts(receipts: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch's receipts and return all receipts for the hours it covers."""
    hour_expr = "unix_seconds(hour_start) DIV 3600 AS hour_no"
    with receipts.appending(
        df.selectExpr("*", f"{batch_id}L AS batch_id", hour_expr)
    ) as staged_df:
        days = dict(
            staged_df.select("hour_no", _BY_RECEIPT_DAY.column).distinct().collect()
        )
    return receipts.read_partitions(days.values()).filter(
        F.col("hour_no").isin(list(days))
    )


class WatchlistDelivery(StreamJob):
    """Delivers each update once to every request that lists its ticker and has no end date."""

    name = "watchlist_delivery"

    def __init__(self, lake: Lake, requests: DataFrame):
        schema = (
            "request_id bigint, update_id bigint, data_pregao date, codneg string, "
            f"preult {PRICE_TYPE}, voltot {VALUE_TYPE}"
        )
        super().__init__(lake, lake.table("watchlist_deliveries", schema, BY_BATCH))
        self.receipts = _receipt_table(lake, "state/watched_updates")
        self.watchlists = stage(
            requests.filter("end_date IS NULL")
            .withColumn("codneg", F.explode(normalize_tickers(F.col("tickers"))))
            .withColumn(
                "salt", F.expr(f"explode(sequence(0, {_WATCHLIST_SALT_BUCKETS - 1}))")
            )
            .select("request_id", "start_date", "codneg", "salt")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(f"{_UTC_HOUR} AS hour_start", *self.output.columns[1:])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.distinct()
        receipts = _record_receipts(self.receipts, updates, batch_id)
        matches = (
            updates.join(
                receipts.filter(f"batch_id < {batch_id}"), "update_id", "left_anti"
            )
            .withColumn(
                "salt", F.expr(f"pmod(hash(update_id), {_WATCHLIST_SALT_BUCKETS})")
            )
            .join(self.watchlists, ["codneg", "salt"])
            .filter("start_date IS NULL OR data_pregao >= start_date")
        )
        self.output.put(batch_id, matches)


class ArrivalMonitor(StreamJob):
    """Counts deliveries, distinct updates and late updates per UTC hour of receipt."""

    name = "arrival_monitor"

    def __init__(self, lake: Lake, days_until_late: int = 1):
        schema = (
            "hour_start timestamp, delivery_count bigint, update_count bigint, late_count bigint, "
            "max_delay_days int"
        )
        super().__init__(lake, lake.table("arrival_delays", schema))
        self.receipts = _receipt_table(
            lake, "state/arrivals", "delay_days int", "deliveries long"
        )
        self.days_until_late = days_until_late

    def transform(self, stream: DataFrame) -> DataFrame:
        delay_expr = f"datediff({_utc_date('received_at')}, data_pregao) AS delay_days"
        return stream.selectExpr(f"{_UTC_HOUR} AS hour_start", "update_id", delay_expr)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(batch_df.columns).agg(
            F.count("*").alias("deliveries")
        )
        new_stats = checkpoint(
            _record_receipts(self.receipts, delivery_counts, batch_id)
            .distinct()
            .groupBy(batch_df.columns)
            .agg(F.sum("deliveries").alias("deliveries"))
            .groupBy("hour_start")
            .agg(
                F.sum("deliveries").alias("delivery_count"),
                F.count("*").alias("update_count"),
                F.count_if(F.col("delay_days") > self.days_until_late).alias(
                    "late_count"
                ),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
        # The output has one row per hour, so a full rewrite is cheap.
        self.output.rewrite(
            lambda df: df.join(new_stats, "hour_start", "anti").union(new_stats)
        )
