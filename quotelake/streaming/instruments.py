"""Streaming jobs that maintain the security master and ticker alerts from the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.codes import SPOT
from quotelake.functions.predicates import all_not_null
from quotelake.lake import Lake
from quotelake.operators.master import build_master, merge_masters
from quotelake.streaming.base import StreamJob
from quotelake.workspace import checkpoint


class MasterRefresh(StreamJob):
    """Merges updates into the lake's security master, treating each as an additional quote."""

    name = "master_refresh"

    def __init__(self, lake: Lake):
        super().__init__(lake, lake.master)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("codisi", "data_pregao", "codneg", "nomres", "especi")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.merge(checkpoint(build_master(batch_df)), merge_masters)


class NewTickerAlerts(StreamJob):
    """Emits one alert per (ISIN, spot ticker) pair that is in the feed but not in `history`."""

    name = "new_ticker_alerts"

    def __init__(self, lake: Lake, history: DataFrame):
        schema = (
            "codisi string, codneg string, alert_kind string, first_received timestamp"
        )
        super().__init__(
            lake, lake.keyed_table("ticker_alerts", schema, "codneg", ("codneg",))
        )
        known_listings = lake.table(
            "state/known_listings", "codisi string, codneg string"
        )
        known_listings.replace(
            _spot_listings(history).select(known_listings.columns).distinct()
        )
        self.known = known_listings.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        return _spot_listings(stream).select("codisi", "codneg", "received_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        alert_kind_expr = """
            CASE WHEN known_codisi THEN 'ticker_change'
                 WHEN known_codneg THEN 'ticker_reuse'
                 ELSE 'new_listing' END
        """
        new_alerts = (
            batch_df.groupBy("codisi", "codneg")
            .agg(F.min("received_at").alias("first_received"))
            .join(self.known, ["codisi", "codneg"], "left_anti")
            .join(self._known("codisi"), "codisi", "left")
            .join(self._known("codneg"), "codneg", "left")
            .selectExpr(
                "codisi", "codneg", f"{alert_kind_expr} AS alert_kind", "first_received"
            )
        )
        self.output.merge(checkpoint(new_alerts), _deduplicate_alerts)

    def _known(self, column: str) -> DataFrame:
        return self.known.selectExpr(column, f"true AS known_{column}").distinct()


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per (ISIN, ticker); late data can only make its timestamp earlier."""
    return alerts.groupBy("codisi", "codneg").agg(
        F.min_by("alert_kind", "first_received").alias("alert_kind"),
        F.min("first_received").alias("first_received"),
    )


def _spot_listings(quotes: DataFrame) -> DataFrame:
    return quotes.filter(f"tpmerc = {SPOT}").filter(all_not_null("codisi", "codneg"))
