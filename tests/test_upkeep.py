"""Tests for table maintenance jobs: idempotency, failure recovery and quarantining."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotelake import InvalidQueryError, Lake, Market
from quotelake.jobs.publish import (
    publish,
    upsert_master,
    register_unknown_codes,
    write_master,
)
from quotelake.jobs.serve import compute_response_sizes
from quotelake.operators.master import build_master
from quotelake.schema import REQUEST_SCHEMA
from quotelake.sources.paths import SparkPath
from tests.builders import make_dataframe, make_quote, make_spot_quote, update
from tests.comparison import to_multiset

HISTORY = [
    make_spot_quote("AAAA3", 0, 1),
    make_spot_quote("AAAA3", 0, 2),
    make_spot_quote("BBBB3", 0, 3),
    make_spot_quote("AAAA3", 40, 4),
]


@pytest.fixture
def stored(spark, lake):
    lake.quotes.replace(make_dataframe(spark, HISTORY))
    return lake


def read_close_prices(lake):
    return sorted(row.preult for row in lake.quotes.read().collect())


def inject_overwrite_failure(monkeypatch, lake):
    """Interrupt the next quotes overwrite right after the old January partition is moved out."""
    original_move_to = SparkPath.move_to

    def move_then_fail(source, target):
        original_move_to(source, target)
        if source.location == f"{lake.quotes.path}/session_month=202201":
            raise KeyboardInterrupt

    monkeypatch.setattr(SparkPath, "move_to", move_then_fail)


def test_append_ignores_uncommitted_files_from_killed_write(spark, stored):
    new_quotes_df = make_dataframe(spark, [make_spot_quote("CCCC3", 0, 9)])
    new_quotes_df.write.parquet(
        f"{stored.quotes.path}/_temporary/0/task_killed/session_month=202201"
    )
    stored.quotes.append(new_quotes_df)
    assert read_close_prices(stored) == [1, 2, 3, 4, 9]


def test_master_upsert_matches_full_rebuild_and_is_idempotent(spark, lake):
    new_quotes = [
        make_spot_quote("OLDA3", -9, 1, codisi="ISINAAAA3"),
        make_spot_quote("BBBB3", 5, 1),
        make_spot_quote("NEWW3", 5, 1),
    ]
    write_master(lake, make_dataframe(spark, HISTORY))
    changes_df = upsert_master(lake, make_dataframe(spark, new_quotes))
    assert to_multiset(
        changes_df.select("ultimo_ticker", "change_kind", "previous_ticker")
    ) == to_multiset([("AAAA3", "changed", "AAAA3"), ("NEWW3", "added", None)])
    assert upsert_master(lake, make_dataframe(spark, new_quotes)).count() == 0
    rebuilt_df = build_master(make_dataframe(spark, HISTORY + new_quotes))
    assert sorted(lake.master.read().select(rebuilt_df.columns).collect()) == sorted(
        rebuilt_df.collect()
    )


def test_master_upsert_rewrites_one_bucket_and_is_visible_to_parquet_readers(
    spark, lake
):
    def list_master_files():
        return set(Path(lake.master.path).rglob("*.parquet"))

    history_df = make_dataframe(
        spark, [make_spot_quote(ticker, 0, 1) for ticker in "ABCDEFG"]
    )
    write_master(Lake(spark, lake.root, buckets=5), history_df)
    files_before = list_master_files()
    upsert_master(
        Lake(spark, lake.root),
        make_dataframe(spark, [make_spot_quote("NEW", 9, 1, codisi="ISINA")]),
    )
    master_df = spark.read.parquet(lake.master.path)
    assert sorted(row.tickers_historicos for row in master_df.collect()) == [
        "A | NEW",
        *"BCDEFG",
    ]
    assert (
        len(files_before - list_master_files())
        == len(list_master_files() - files_before)
        == 1
        < len(files_before)
    )


def test_failed_replace_preserves_existing_table(spark, stored):
    failing_df = (
        make_dataframe(spark, HISTORY)
        .repartition(2)
        .withColumn("codneg", F.raise_error("no luck"))
    )
    with pytest.raises(Exception, match="no luck"):
        stored.quotes.replace(
            failing_df.withColumn("codneg", F.col("codneg").cast("string"))
        )
    assert spark.read.parquet(stored.quotes.path).count() == len(HISTORY)


def test_replace_backs_up_files_from_another_run(spark, lake):
    make_dataframe(spark, HISTORY[:1]).write.parquet(
        f"{lake.quotes.path}/session_month=202201"
    )
    for _ in range(2):
        lake.quotes.replace(make_dataframe(spark, HISTORY[2:]))
    (backup_dir,) = Path(f"{lake.quotes.path}.replaced").iterdir()
    assert [
        row.preult for row in spark.read.parquet(str(backup_dir / "old")).collect()
    ] == [1]
    assert read_close_prices(lake) == [3, 4]


def test_descriptions_resolve_from_stored_lookup_tables(spark, lake):
    publish(
        lake,
        make_dataframe(
            spark,
            [
                make_spot_quote("A", 0, 1, codbdi=13),
                make_spot_quote("B", 0, 1, tpmerc=21),
                make_quote(),
            ],
        ),
    )
    lake.market_types.append(
        spark.sql("SELECT 21 AS tpmerc, 'BALCÃO' AS descricao_tpmerc")
    )
    assert to_multiset(register_unknown_codes(lake)) == to_multiset(
        [("codbdi", 13, "CÓDIGO 13")]
    )
    assert register_unknown_codes(lake).isEmpty()
    market = Market.open(spark, lake.root)
    assert [row.codneg for row in market.get_quotes(bdi="código 13").collect()] == ["A"]
    assert [
        row.codneg for row in market.get_quotes(market=["balcão", 99]).collect()
    ] == ["B"]
    with pytest.raises(InvalidQueryError):
        market.get_quotes(market="código 21")


def test_invalid_requests_are_quarantined(spark, lake):
    requests = [
        {"request_id": 1, "tickers": ["aaaa3"]},
        {"request_id": 2, "tickers": ["aaaa3"], "specification": ["(PN"]},
        {"request_id": 3},
    ]
    market = Market(make_dataframe(spark, HISTORY))
    sizes_df = compute_response_sizes(
        lake, market, make_dataframe(spark, requests, REQUEST_SCHEMA)
    )
    assert to_multiset(sizes_df) == to_multiset([(1, 3, 1, 3000)])
    rejected_df = spark.read.parquet(f"{lake.root}/quarantine/rejected_requests")
    assert to_multiset(rejected_df) == to_multiset(
        [(2, "bad_pattern"), (3, "no_selector")]
    )
