"""Test answer sizes against brute-force counts, with a hot ticker and many date ranges per filter."""

import itertools
import random
import re

import pytest

from quotelake.operators.answer_sizes import answer_sizes
from quotelake.operators.master import build_master
from quotelake.operators.requests import validated
from quotelake.schema import REQUEST_SCHEMA
from quotelake.workspace import stage
from tests.builders import day, make_dataframe, make_spot_quote
from tests.comparison import get_physical_plan

TICKERS = ["HOTT3", "COLD3", "RARE4"]
FILTERS = [
    ({"tickers": ["HOTT3", "RARE4"]}, lambda row: row["codneg"] in ("HOTT3", "RARE4")),
    ({"isins": ["ISINCOLD3"]}, lambda row: row["codisi"] == "ISINCOLD3"),
    ({"ticker_root": "HOTT", "market": ["20"]}, lambda row: row["tpmerc"] == 20),
    ({"market": ["10"]}, lambda row: row["tpmerc"] == 10),
]


def make_skewed_quotes():
    rng = random.Random(0)
    quotes = [
        make_spot_quote(rng.choice(TICKERS), rng.randrange(200), 1, voltot=n)
        for n in range(60)
    ]
    for market in (10, 20):
        quotes += [
            make_spot_quote("HOTT3", 64, 1, voltot=n % 7 or None, tpmerc=market)
            for n in range(20)
        ]
    quotes += [
        make_spot_quote("COLD3", 65, 1) | {name: None}
        for name in ("codneg", "data_pregao", "voltot")
    ]
    return quotes * 2


def is_in_date_range(trade_date, start, end):
    if trade_date is None:
        return start is None and end is None
    return (start or trade_date) <= trade_date <= (end or trade_date)


def test_matches_reference_for_all_filters_and_date_ranges(spark, as_if_large):
    quotes = make_skewed_quotes()
    requests = []
    expected = []
    bounds = [None, *map(day, (-1, 0, 30, 63, 64, 65, 128, 199))]
    cases = itertools.product(FILTERS, bounds, bounds)
    for request_id, ((arguments, predicate), start, end) in enumerate(cases):
        requests.append(
            {
                "request_id": request_id,
                "start_date": start,
                "end_date": end,
                **arguments,
            }
        )
        rows = [
            row
            for row in quotes
            if predicate(row) and is_in_date_range(row["data_pregao"], start, end)
        ]
        volumes = [row["voltot"] for row in rows if row["voltot"] is not None]
        tickers = {row["codneg"] for row in rows} - {None}
        expected.append(
            (request_id, len(rows), len(tickers), sum(volumes) if volumes else None)
        )

    quotes_df = make_dataframe(spark, quotes)
    requests_df = validated(make_dataframe(spark, requests, REQUEST_SCHEMA))
    assert (
        sorted(answer_sizes(requests_df, quotes_df, build_master(quotes_df)).collect())
        == expected
    )


def test_partitions_scale_with_quote_count_and_filters_are_not_broadcast(
    spark, monkeypatch
):
    plans = []

    def stage_spy(df):
        plans.append(get_physical_plan(df, "simple"))
        return stage(df)

    monkeypatch.setattr("quotelake.operators.answer_sizes.stage", stage_spy)
    monkeypatch.setattr("quotelake.operators.answer_sizes._QUOTES_PER_TASK", 2)
    quotes_df = make_dataframe(
        spark, [make_spot_quote("HOTT3", n, 1, voltot=1) for n in range(46)]
    )
    requests_df = validated(
        make_dataframe(spark, [{"request_id": 1, "tickers": ["HOTT3"]}], REQUEST_SCHEMA)
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert answer_sizes(requests_df, quotes_df, build_master(quotes_df)).collect() == [
        (1, 46, 1, 46)
    ]
    assert re.search(r"SortMergeJoin \[(key|slot),", plans[-1])
    assert re.search(r"hashpartitioning\(((key|slot), ){2}23\)", plans[-1])
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


@pytest.mark.parametrize("per_task", [250_000, 40], ids=["even", "crowded task"])
def test_each_quote_is_shuffled_once_for_all_join_keys(spark, monkeypatch, per_task):
    # One ISIN spans several ticker roots as well as short, empty and null tickers.
    symbols = ["HOTT3", "HOTT4", "COLD3", "AB", "A B", "", None]
    quotes = [
        make_spot_quote(s, n, 1, voltot=n, codisi="SHARED")
        for s in symbols
        for n in range(0, 600, 50)
    ]
    quotes += [make_spot_quote("HOTT3", 64, 1, voltot=2)] * 100
    quotes += [
        make_spot_quote("HOTT3", 1, 1) | {name: None}
        for name in ("codisi", "data_pregao", "voltot")
    ]
    unmatched_quotes = [make_spot_quote("IDLE3", n, 1) for n in range(50)]
    filters = [
        ({"tickers": ["hott3", None, "HOTT3"]}, lambda row: row["codneg"] == "HOTT3"),
        (
            {"tickers": ["AB", "A B", ""]},
            lambda row: row["codneg"] in ("AB", "A B", ""),
        ),
        ({"ticker_root": "HOTT"}, lambda row: row["codneg"] in ("HOTT3", "HOTT4")),
        ({"ticker_root": "HOTT4"}, lambda row: row["codneg"] == "HOTT4"),
        (
            {"isins": ["SHARED", None, "SHARED", "NONE"]},
            lambda row: row["codisi"] == "SHARED",
        ),
        ({"isins": ["ISINHOTT3"]}, lambda row: row["codisi"] == "ISINHOTT3"),
    ]
    requests, expected = [], []
    for request_id, (arguments, predicate) in enumerate(filters):
        rows = list(filter(predicate, quotes))
        tickers = {row["codneg"] for row in rows} - {None}
        requests.append({"request_id": request_id, **arguments})
        expected.append(
            (
                request_id,
                len(rows),
                len(tickers),
                sum(row["voltot"] or 0 for row in rows),
            )
        )

    quotes_df = make_dataframe(spark, quotes + unmatched_quotes)
    requests_df = validated(make_dataframe(spark, requests, REQUEST_SCHEMA))
    original_repartition = type(quotes_df).repartitionById
    repartitioned_counts = []
    plans = []

    def repartition_spy(df, *args):
        if "codneg" in df.columns:
            repartitioned_counts.append(df.count())
        return original_repartition(df, *args)

    def stage_spy(df):
        plans.append(get_physical_plan(df, "simple"))
        return stage(df)

    monkeypatch.setattr(type(quotes_df), "repartitionById", repartition_spy)
    monkeypatch.setattr("quotelake.operators.answer_sizes.stage", stage_spy)
    monkeypatch.setattr("quotelake.operators.answer_sizes._QUOTES_PER_TASK", per_task)
    assert (
        sorted(answer_sizes(requests_df, quotes_df, build_master(quotes_df)).collect())
        == expected
    )
    is_shuffled_by_key = re.search(r"hashpartitioning\((key|slot|task),", plans[-1])
    if per_task > len(quotes):
        assert repartitioned_counts == [len(quotes)] and not is_shuffled_by_key
    else:
        assert 0 < sum(repartitioned_counts) <= len(quotes) - 100 and is_shuffled_by_key
