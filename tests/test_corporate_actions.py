"""Test corporate action adjustment, reconciliation and the momentum backtest on handwritten data."""

from datetime import date

import pytest

from quotelake.models.adjustment import compute_adjusted_closes, reconcile
from quotelake.plans.corporate_actions import momentum_backtest
from quotelake.schema import ACTION_SCHEMA
from tests.builders import day, make_dataframe, notice, make_spot_quote
from tests.messy import write_tables

# (day offset, closing price, distribution number) for a single stock.
SESSIONS = [
    (0, 100, 1),
    (1, 98, 2),
    (4, 49, None),
    (5, 50, 3),
    (6, 10, 4),
    (7, 10, 4),
    (8, 10, 3),
]
NOTICES = [
    notice(1, "X", day(1), "dividend", cash=9),
    *[notice(2, "X", day(1), "dividend", cash=2)] * 2,
    notice(3, "X", day(2), "split", ratio=2),
    notice(4, "X", day(6), "split", ratio=5),
    notice(5, "X", day(6), "split", ratio=0),
    notice(6, "X", day(7), "interest", cash=1),
    notice(7, "X", day(7), "dividend", cash=999),
    notice(8, "X", day(8), "SPLIT", ratio=3),
    notice(9, "X", day(0), "split", ratio=3),
    notice(10, "X", day(9), "split", ratio=3),
    notice(11, "x", day(5), "split", ratio=3),
]


@pytest.fixture
def market(spark):
    quotes = [
        make_spot_quote("A", n, close, codisi="X", dismes=distribution_no)
        for n, close, distribution_no in SESSIONS
    ]
    return make_dataframe(spark, quotes * 2), make_dataframe(
        spark, NOTICES, ACTION_SCHEMA
    )


def test_applies_only_effective_notices_within_price_history(market):
    rows = compute_adjusted_closes(*market).orderBy("data_pregao").collect()
    events = {row.data_pregao: row.event_kind for row in rows if row.event_kind}
    assert events == {day(1): "dividend", day(4): "split", day(7): "dividend"}
    assert [row.adjusted_close for row in rows] == pytest.approx(
        [44.1, 44.1, 44.1, 45, 9, 10, 10]
    )


def test_notices_are_reconciled_with_distribution_numbers(market):
    assert [row[1:] for row in reconcile(*market).orderBy("data_pregao").collect()] == [
        (day(1), day(0), 1, 1, "matched", pytest.approx(1)),
        (day(5), day(1), 1, 1, "matched", pytest.approx(45 / 44.1)),
        (day(6), day(5), 1, 0, "unannounced", pytest.approx(0.2)),
        (day(7), day(6), 0, 1, "unconfirmed", pytest.approx(10 / 9)),
        (day(8), day(7), -1, 0, "unconfirmed", pytest.approx(1)),
    ]


def test_momentum_ranks_by_past_return_without_survivorship_bias(spark, tmp_path, lake):
    def make_date(month_offset, day_of_month=1):
        return date(2022 + month_offset // 12, month_offset % 12 + 1, day_of_month)

    # Closing prices for months 0-1, 11-12, 13 and 14. E has a 2-for-1 split in month 13.
    closes = {
        "A": (10, 5, 10, 30),
        "B": (10, 10, 5, None),
        "C": (10, 10, None, 10),
        "D": (10, 20, 20, 10),
        "E": (10, 40, 30, 30),
        "F": (10, 1, 4, 4),
    }
    quotes = [
        make_spot_quote(
            ticker, (make_date(month_offset, 20) - day(0)).days, close, codisi=ticker
        )
        for ticker, (start_close, end_close, *holding_closes) in closes.items()
        for month_offset, close in zip(
            (0, 1, 11, 12, 13, 14),
            (start_close, start_close, end_close, end_close, *holding_closes),
        )
        if close
    ]
    split = notice(1, "E", make_date(13, 5), "split", ratio=2)
    data_dir = write_tables(tmp_path, {"quotes": quotes, "corporate_actions": [split]})
    assert sorted(momentum_backtest(spark, data_dir, lake.root).collect()) == [
        (make_date(13), 1, 2, 3, 3),
        (make_date(13), 2, 1, 0.5, 0.5),
        (make_date(13), 3, 1, 1, 1),
        (make_date(13), 4, 1, 1, 1),
        (make_date(13), 5, 1, 1.5, 1.5),
        (make_date(14), 1, 1, 1, 3),
        (make_date(14), 2, 1, 3, 1.5),
        (make_date(14), 3, 1, 1, 1),
        (make_date(14), 4, 1, 0.5, 0.5),
        (make_date(14), 5, 1, 1, 1.5),
    ]
    holdings_df = spark.read.parquet(f"{lake.root}/momentum_holdings").filter(
        "codisi = 'E'"
    )
    assert {(row.signal, row.quintile) for row in holdings_df.collect()} == {(4, 5)}
