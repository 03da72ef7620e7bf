"""Plans that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.publish import write_master
from quotelake.lake import Lake
from quotelake.plans._sql import HAS_KEY, build_master_sql, build_latest_updates_sql
from quotelake.schema import MASTER_COLUMNS
from quotelake.sources.inbox import Folder
from quotelake.sources.inputs import Inputs
from quotelake.streaming.archives import ArchiveIngest, FolderIngest
from quotelake.streaming.feed import ArrivalMonitor, WatchlistDelivery
from quotelake.streaming.instruments import MasterRefresh, NewTickerAlerts
from quotelake.streaming.quotes import LatestQuoteSnapshot, QuoteUpsert, SessionTotals


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest new and reissued archives, then aggregate records by source file and trade date."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    if isinstance(folder := inputs.archives(), Folder):
        job = FolderIngest(lake, folder)
        records = job.catch_up(job.ticks())
    else:
        records = ArchiveIngest(lake).catch_up(inputs.archive_stream())
    return records.groupBy("source_file", "data_pregao").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("codneg").alias("ticker_count"),
        F.sum("voltot").alias("total_voltot"),
    )


def stream_quote_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert feed updates into a table, keeping the last received version of each quote."""
    return QuoteUpsert(Lake(spark, output_root)).catch_up(
        Inputs(spark, data_dir).update_stream()
    )


STREAM_QUOTE_UPSERT_SQL = build_latest_updates_sql("quote_updates")


def stream_security_master(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the security master from quote history, then refresh it from the update stream."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    write_master(lake, inputs.quotes())
    return MasterRefresh(lake).catch_up(inputs.update_stream()).select(*MASTER_COLUMNS)


STREAM_SECURITY_MASTER_SQL = build_master_sql(
    "(FROM quotes UNION ALL BY NAME FROM quote_updates)"
)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain a snapshot of the latest close, bid and ask per ticker and market."""
    return LatestQuoteSnapshot(Lake(spark, output_root)).catch_up(
        Inputs(spark, data_dir).update_stream()
    )


STREAM_LATEST_QUOTES_SQL = f"""
    SELECT codneg, tpmerc, data_pregao, preult, preofc, preofv, update_id, received_at
    FROM quote_updates WHERE {HAS_KEY}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY codneg, tpmerc ORDER BY data_pregao DESC, received_at DESC, update_id DESC)
"""


def stream_session_totals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain totals per session and market, retracting quotes superseded by corrections."""
    return SessionTotals(Lake(spark, output_root)).catch_up(
        Inputs(spark, data_dir).update_stream()
    )


STREAM_SESSION_TOTALS_SQL = f"""
    SELECT data_pregao, tpmerc, count(*) AS quote_count, sum(totneg)::BIGINT AS total_totneg,
           sum(voltot)::DECIMAL(28, 2) AS total_voltot
    FROM ({build_latest_updates_sql("quote_updates")}) GROUP BY ALL
"""


def stream_new_tickers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Emit one alert for each new listing, ticker change or ticker reuse in the feed."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    return NewTickerAlerts(lake, inputs.quotes()).catch_up(inputs.update_stream())


STREAM_NEW_TICKERS_SQL = """
    WITH known AS (FROM quotes WHERE tpmerc = 10 AND codisi IS NOT NULL AND codneg IS NOT NULL)
    SELECT codisi, codneg,
           CASE WHEN codisi IN (SELECT codisi FROM known) THEN 'ticker_change'
                WHEN codneg IN (SELECT codneg FROM known) THEN 'ticker_reuse'
                ELSE 'new_listing' END AS alert_kind,
           min(received_at) AS first_received
    FROM quote_updates ANTI JOIN known USING (codisi, codneg)
    WHERE tpmerc = 10 AND codisi IS NOT NULL AND codneg IS NOT NULL GROUP BY codisi, codneg
"""


def stream_watchlist_matches(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deliver each update once to every matching watchlist (a ticker request with no end date)."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    return WatchlistDelivery(lake, inputs.requests()).catch_up(inputs.update_stream())


STREAM_WATCHLIST_MATCHES_SQL = """
    SELECT DISTINCT request_id, update_id, data_pregao, codneg, preult, voltot
    FROM (SELECT request_id, start_date, upper(unnest(tickers)) AS codneg
          FROM quote_requests WHERE end_date IS NULL)
    JOIN quote_updates USING (codneg) WHERE start_date IS NULL OR data_pregao >= start_date
"""


def stream_arrival_delays(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute hourly feed metrics: volume, duplicate deliveries and late-arriving quotes."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    return ArrivalMonitor(lake).catch_up(inputs.update_stream())


STREAM_ARRIVAL_DELAYS_SQL = """
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
           count(*) AS delivery_count, count(DISTINCT update_id) AS update_count,
           count(DISTINCT update_id) FILTER (delay > 1) AS late_count,
           max(delay)::INT AS max_delay_days
    FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - data_pregao AS delay
          FROM quote_updates)
    GROUP BY ALL
"""
