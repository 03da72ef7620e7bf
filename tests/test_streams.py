"""Streaming jobs match the batch result regardless of input order, batching and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake import Folder, Market
from quotelake.jobs.publish import write_dimensions, write_master
from quotelake.plans import streams
from quotelake.schema import FILE_SCHEMA, MASTER_COLUMNS, REQUEST_SCHEMA, UPDATE_SCHEMA
from quotelake.sources.inputs import Inputs
from quotelake.streaming.archives import ArchiveIngest, FolderIngest
from quotelake.streaming.feed import ArrivalMonitor, WatchlistDelivery
from quotelake.streaming.instruments import MasterRefresh, NewTickerAlerts
from quotelake.streaming.quotes import LatestQuoteSnapshot, QuoteUpsert, SessionTotals
from tests import plain_loader as plain
from tests.builders import (
    make_archive,
    make_arrow_table,
    make_dataframe,
    read_rows,
    make_spot_quote,
    make_ticker_file,
    update,
)
from tests.comparison import assert_matches_sql, to_multiset, get_physical_plan


@pytest.fixture
def bumpy_run(spark, messy_dir, tmp_path):
    """Stream shuffled rows in three micro-batches, fail before the second commits, and restart."""

    def run_with_restart(make_job, table="quote_updates", schema=UPDATE_SCHEMA):
        rows = read_rows(messy_dir, table)
        random.Random(0).shuffle(rows)
        (tmp_path / "feed").mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(rows[part::3], schema),
                tmp_path / f"feed/{part}.parquet",
            )
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        stream_df = reader.parquet(str(tmp_path / "feed"))

        failing_job = make_job()
        original_write_batch = failing_job.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the commit")

        failing_job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            failing_job.catch_up(stream_df)
        return make_job().catch_up(stream_df)

    return run_with_restart


def test_quote_upsert(spark, lake, messy_dir, bumpy_run):
    result_df = bumpy_run(lambda: QuoteUpsert(lake))
    assert_matches_sql(result_df, streams.STREAM_QUOTE_UPSERT_SQL, messy_dir)
    assert to_multiset(
        QuoteUpsert(lake).quarantine.read().drop("batch_id")
    ) == to_multiset(
        row
        for row in read_rows(messy_dir, "quote_updates")
        if None in (row["data_pregao"], row["codneg"], row["tpmerc"])
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(SessionTotals, streams.STREAM_SESSION_TOTALS_SQL, id="totals"),
        pytest.param(LatestQuoteSnapshot, streams.STREAM_LATEST_QUOTES_SQL, id="board"),
        pytest.param(ArrivalMonitor, streams.STREAM_ARRIVAL_DELAYS_SQL, id="delays"),
    ],
)
def test_feed_only_jobs_match_batch_result(lake, messy_dir, bumpy_run, job, sql):
    assert_matches_sql(bumpy_run(lambda: job(lake)), sql, messy_dir)


def test_streams_input_table_from_directory(spark, messy_dir, tmp_path, monkeypatch):
    updates_df = Inputs(spark, messy_dir).updates()
    updates_df.repartition(2).write.parquet(str(tmp_path / "quote_updates.parquet"))
    monkeypatch.setattr("quotelake.sources.inputs.BYTES_PER_MICRO_BATCH", 1)
    latest_quotes_df = streams.stream_latest_quotes(spark, str(tmp_path))
    assert_matches_sql(latest_quotes_df, streams.STREAM_LATEST_QUOTES_SQL, messy_dir)


def test_master_refresh(spark, lake, messy_dir, bumpy_run):
    write_master(lake, Inputs(spark, messy_dir).quotes())
    result_df = bumpy_run(lambda: MasterRefresh(lake)).select(*MASTER_COLUMNS)
    assert_matches_sql(result_df, streams.STREAM_SECURITY_MASTER_SQL, messy_dir)


def test_new_ticker_alerts(spark, lake, messy_dir, bumpy_run):
    history_filter = "codisi LIKE 'QMB%' AND codneg != 'NUVQ3'"
    history_df = Inputs(spark, messy_dir).quotes().filter(history_filter)
    alerts_df = bumpy_run(lambda: NewTickerAlerts(lake, history_df))
    sql = f"WITH quotes AS (FROM main.quotes WHERE {history_filter}) FROM ({streams.STREAM_NEW_TICKERS_SQL})"
    assert_matches_sql(alerts_df, sql, messy_dir)
    assert alerts_df.select("alert_kind").distinct().count() == 3


def test_watchlist_delivery(spark, lake, messy_dir, bumpy_run):
    result_df = bumpy_run(
        lambda: WatchlistDelivery(lake, Inputs(spark, messy_dir).requests())
    )
    assert_matches_sql(result_df, streams.STREAM_WATCHLIST_MATCHES_SQL, messy_dir)


def test_archive_ingest(lake, messy_dir, bumpy_run):
    result_df = bumpy_run(lambda: ArchiveIngest(lake), "raw_archives", FILE_SCHEMA)
    assert to_multiset(result_df) == to_multiset(
        plain.records(plain.archived_files(messy_dir))
    )

    write_dimensions(lake)
    actual_df = Market.open(lake.spark, lake.root).get_quotes(
        tickers="zorv3", start_date="2023-01-01"
    )
    expected_df = result_df.filter("codneg = 'ZORV3' AND data_pregao >= '2023-01-01'")
    assert (
        to_multiset(actual_df)
        == to_multiset(expected_df.select(actual_df.columns))
        != to_multiset([])
    )
    assert "(session_month >= 202301)" in get_physical_plan(actual_df)


def test_reissued_file_replaces_rows_and_older_version_is_ignored(
    spark, lake, tmp_path
):
    landing_dir = Path(tmp_path, "raw")
    landing_dir.mkdir()

    def ingest_file(name, content, days_old=0):
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (time.time() - days_old * 86_400,) * 2)
        job = FolderIngest(lake, Folder(spark, str(landing_dir)))
        return sorted(row.codneg for row in job.catch_up(job.ticks()).collect())

    assert ingest_file(
        "_b.zip", make_archive(("day", make_ticker_file("B1", "B2")))
    ) == ["B1", "B2"]
    (landing_dir / "junk.zip").write_bytes(b"junk")
    assert ingest_file(
        "c.zip", make_archive(("day", make_ticker_file("C1"))), days_old=60
    ) == ["C1"]
    assert ingest_file("a.zip", make_archive(("day", make_ticker_file("A1")))) == ["C1"]
    assert [row.file_name for row in ArchiveIngest(lake).skipped().collect()] == [
        "junk.zip"
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(QuoteUpsert, streams.STREAM_QUOTE_UPSERT_SQL, id="quotes"),
        pytest.param(MasterRefresh, streams.STREAM_SECURITY_MASTER_SQL, id="master"),
        pytest.param(LatestQuoteSnapshot, streams.STREAM_LATEST_QUOTES_SQL, id="board"),
        pytest.param(NewTickerAlerts, streams.STREAM_NEW_TICKERS_SQL, id="alerts"),
    ],
)
def test_parquet_output_is_up_to_date_after_each_micro_batch(
    spark, lake, messy_dir, job, sql
):
    job = job(lake, make_dataframe(spark, [])) if job is NewTickerAlerts else job(lake)
    updates_df = Inputs(spark, messy_dir).updates()
    columns = MASTER_COLUMNS if isinstance(job, MasterRefresh) else job.output.columns
    for batch_id, (min_id, max_id) in enumerate([(0, 19), (20, 22), (10, 99)]):
        batch_df = updates_df.filter(updates_df.update_id.between(min_id, max_id))
        job.write_batch(job.transform(batch_df), batch_id)
        expected_sql = f"""
            WITH quotes AS (FROM main.quotes LIMIT 0),
                 quote_updates AS (FROM main.quote_updates WHERE update_id <= {max_id}) FROM ({sql})
        """
        assert_matches_sql(
            spark.read.parquet(job.output.path).select(*columns),
            expected_sql,
            messy_dir,
        )


@pytest.mark.parametrize("job", [SessionTotals, ArrivalMonitor, WatchlistDelivery])
def test_late_micro_batch_reads_only_affected_state_partition(spark, lake, job):
    def process_batch(batch_id, day_offset):
        rows = [
            update(
                day_offset, 24 * 60 * day_offset, make_spot_quote("A", day_offset, 1)
            )
        ]
        job.write_batch(
            job.transform(make_dataframe(spark, rows, UPDATE_SCHEMA)), batch_id
        )

    requests_df = make_dataframe(
        spark, [{"request_id": 1, "tickers": ["a"]}], REQUEST_SCHEMA
    )
    job = job(lake, requests_df) if job is WatchlistDelivery else job(lake)
    for i in range(5):
        process_batch(i, i)
    # Corrupt every daily state partition except the second, so that reading any of them fails.
    partitions = sorted(Path(lake.root, "state").glob("*/*=*"))
    assert len(partitions) == 5
    for file in (
        file
        for partition in partitions
        if partition != partitions[1]
        for file in partition.glob("*.parquet")
    ):
        file.write_bytes(b"ruined")
    process_batch(5, 1)
    assert job.result().count() == 5
