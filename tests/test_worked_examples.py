"""Tests for the predefined queries on small quote datasets with hand-computed expected rows."""

import math
from datetime import date

import numpy as np
import pytest

from quotelake.models.sketches import build_monthly_ticker_sketches
from quotelake.plans import (
    derivatives,
    dimensions,
    estimates,
    instruments,
    market_wide,
    price_series,
    query_steps,
    request_log,
    upkeep,
)
from quotelake.sources.inputs import Inputs
from tests.builders import NOON, day, make_quote, make_spot_quote, update
from tests.comparison import to_multiset, get_physical_plan
from tests.messy import write_tables

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a function that runs a query on the given tables and rounds floats in the result."""

    def run_query(query, quotes, **tables):
        rows = query(
            spark, write_tables(tmp_path, {"quotes": quotes, **tables})
        ).collect()
        return to_multiset(
            [round(v, 6) if isinstance(v, float) else v for v in row] for row in rows
        )

    return run_query


def make_request(request_id, tickers, start=None, end=None, **overrides):
    bounds = {"start_date": start, "end_date": end}
    dates = {
        name: day(day_offset)
        for name, day_offset in bounds.items()
        if day_offset is not None
    }
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "tickers": tickers,
        **dates,
        **overrides,
    }


def test_missing_isin_is_filled_from_earlier_quotes_only(rows_of):
    isins = [(0, None), (1, "Y"), (1, "X"), (3, None), (3, None), (4, "LATER")]
    quotes = [make_spot_quote("A", n, 1, codisi=isin) for n, isin in isins]
    assert rows_of(instruments.backfill_missing_isins, quotes) == to_multiset(
        [("A", day(0), 1, None, None), ("A", day(3), 2, "X", day(1))]
    )


def test_reappearing_ticker_starts_new_identity_period(rows_of):
    quotes = [
        make_spot_quote(t, n, 1, codisi="X")
        for n, t in [(0, "A"), (2, "A"), (3, "B"), (9, "A")]
    ]
    quotes.append(make_spot_quote("C", 3, 1, codisi="X", nomres="ACME"))
    assert rows_of(instruments.asset_identity_periods, quotes) == to_multiset(
        [
            ("X", "codneg", "A", day(0), day(2), day(3)),
            ("X", "codneg", "B", day(3), day(3), day(9)),
            ("X", "codneg", "A", day(9), day(9), None),
            ("X", "nomres", "ACME", day(3), day(3), None),
        ]
    )


def test_ticker_reuse_is_concurrent_when_date_ranges_overlap(rows_of):
    isins = [(0, "X"), (2, "X"), (2, "X"), (2, "Y"), (5, "Z")]
    quotes = [
        *(make_spot_quote("A", n, 1, codisi=isin) for n, isin in isins),
        make_spot_quote("B", 0, 1),
    ]
    assert rows_of(instruments.reused_tickers, quotes) == to_multiset(
        [
            ("A", "X", day(0), day(2), 2, True),
            ("A", "Y", day(2), day(2), 1, True),
            ("A", "Z", day(5), day(5), 1, False),
        ]
    )


def test_instrument_stays_listed_in_month_without_trades(rows_of):
    quotes = [
        make_spot_quote("A", 0, 1),
        make_spot_quote("A", 60, 1),
        make_spot_quote("B", 35, 1),
        make_spot_quote("B", 36, 1),
    ]
    assert rows_of(instruments.listings_by_month, quotes) == to_multiset(
        [(JANUARY, 1, 1, 0, 1), (FEBRUARY, 1, 1, 1, 2), (MARCH, 1, 0, 1, 1)]
    )


def test_trading_gap_requires_five_missed_sessions_not_calendar_days(rows_of):
    quotes = [make_spot_quote("DAILY", n, 1) for n in range(0, 21, 3)]
    quotes += [
        make_spot_quote("FIVE", 0, 1),
        make_spot_quote("FIVE", 18, 1),
        make_spot_quote("FOUR", 0, 1),
        make_spot_quote("FOUR", 15, 1),
    ]
    assert rows_of(instruments.trading_gaps, quotes) == to_multiset(
        [("FIVE", day(0), day(18), 5)]
    )


def test_daily_returns_use_highest_valid_close(rows_of):
    quotes = [
        make_spot_quote("A", 0, 8),
        make_spot_quote("A", 0, 10),
        make_spot_quote("A", 1, 99, premax=1),
        make_spot_quote("A", 4, 15),
    ]
    assert rows_of(price_series.daily_returns, quotes) == to_multiset(
        [("A", day(0), 10, None, None, None), ("A", day(4), 15, day(0), 0.5, 0.405465)]
    )


def test_monthly_bars_deduplicate_quotes_per_session(rows_of):
    quotes = [
        make_spot_quote("A", 0, 10, preabe=9, premin=8),
        make_spot_quote("A", 0, 7),
        make_spot_quote("A", 5, 12, premax=14),
    ]
    quotes += [make_spot_quote("A", 40, 3, preabe=None, voltot=None)] * 2
    assert rows_of(price_series.monthly_bars, quotes) == to_multiset(
        [
            ("A", JANUARY, 9, 14, 8, 12, 200, 2000, 2),
            ("A", FEBRUARY, None, 3, 3, 3, 100, None, 1),
        ]
    )


def test_close_panel_forward_fills_between_first_and_last_trade(rows_of):
    quotes = [
        make_spot_quote("A", 0, 1),
        make_spot_quote("A", 7, 2),
        make_spot_quote("B", 3, 5),
    ]
    assert rows_of(price_series.filled_close_panel, quotes) == to_multiset(
        [
            ("A", day(0), 1, day(0), 0),
            ("A", day(3), 1, day(0), 1),
            ("A", day(7), 2, day(7), 0),
            ("B", day(3), 5, day(3), 0),
        ]
    )


def test_odd_lots_join_to_round_lots_by_session(rows_of):
    odd_lots = [
        make_spot_quote("AF", n, close, tpmerc=20)
        for n, close in [(0, 12), (1, 9), (2, 50)]
    ]
    quotes = [make_spot_quote("A", 0, 10), make_spot_quote("A", 1, 10), *odd_lots]
    assert rows_of(price_series.odd_lot_premium, quotes) == to_multiset(
        [("A", JANUARY, 2, 1, 1.05, 1.2)]
    )


def test_option_moneyness_uses_as_of_spot_price(rows_of):
    contract_terms = {"codisi": "ISINA", "preexe": 8, "datven": day(10)}
    options = [("C", 0, 70), ("C", 4, 70), ("P", 4, 80)]
    quotes = [
        make_spot_quote(ticker, n, 1, tpmerc=market, **contract_terms)
        for ticker, n, market in options
    ]
    quotes += [make_spot_quote("A", 1, 10), make_spot_quote("A", 5, 99)]
    assert rows_of(derivatives.option_moneyness, quotes) == to_multiset(
        [
            (day(0), "C", "ISINA", 70, day(10), 8, 1, None, None, None, None, 10),
            (day(4), "C", "ISINA", 70, day(10), 8, 1, day(1), 10, 1.25, 2, 6),
            (day(4), "P", "ISINA", 80, day(10), 8, 1, day(1), 10, 1.25, 0, 6),
        ]
    )


def test_put_call_ratios_exclude_duplicates_and_exercises(rows_of):
    trades = [("C", 0, 70, 40)] * 2 + [
        ("P", 0, 80, 10),
        ("CE", 0, 12, 999),
        ("P", 1, 80, 5),
    ]
    quotes = [
        make_spot_quote(t, n, 1, tpmerc=market, voltot=v, codisi="X")
        for t, n, market, v in trades
    ]
    assert rows_of(derivatives.put_call_ratios, quotes) == to_multiset(
        [("X", day(0), 40, 10, 0.25, 2), ("X", day(1), 0, 5, None, 1)]
    )


def test_forward_rate_curve_forward_fills_median_rate(rows_of):
    quotes = [make_spot_quote(ticker, n, 100) for ticker in "AB" for n in (0, 1, 4)]
    forwards = [("A", 1, 110), ("B", 1, 90), ("B", 1, 80), ("A", 2, 500)]
    quotes += [
        make_spot_quote("T", n, p, codisi=f"ISIN{t}", tpmerc=30, prazot=73)
        for t, n, p in forwards
    ]
    expected_rate = round(5 * (math.log(1.1) + math.log(0.9)) / 2, 6)
    assert rows_of(derivatives.forward_rate_curve, quotes) == to_multiset(
        [(day(1), 73, day(1), 2, expected_rate), (day(4), 73, day(1), 2, expected_rate)]
    )


def test_year_end_master_snapshot_excludes_later_quotes(rows_of):
    quotes = [
        make_spot_quote("OLD", 0, 1, codisi="X"),
        make_spot_quote("NEW", 400, 1, codisi="X"),
        make_spot_quote("GONE", 0, 1),
    ]
    assert rows_of(dimensions.year_end_masters, quotes) == to_multiset(
        [
            (2022, "X", "OLD", None, None, "OLD", ""),
            (2023, "X", "NEW", None, None, "NEW | OLD", ""),
            *(
                (year, "ISINGONE", "GONE", None, None, "GONE", "")
                for year in (2022, 2023)
            ),
        ]
    )


def test_restatement_report_uses_only_latest_correction(rows_of):
    corrections = [
        make_spot_quote("A", 0, 5, preult=6, voltot=None),
        make_spot_quote("A", 0, 9),
        make_spot_quote("NEW", 0, 1),
    ]
    updates = [update(n, -n, row) for n, row in enumerate(corrections)]
    key = (day(0), "A", 10, None)
    assert rows_of(
        upkeep.restatement_report,
        [make_spot_quote("A", 0, 5)] * 2,
        quote_updates=updates,
    ) == to_multiset([(*key, "preult", 5, 6, 0), (*key, "voltot", 1000, None, 0)])


def test_portfolio_growth_is_mean_over_priced_tickers(rows_of):
    quotes = [
        make_spot_quote("A", 0, 10),
        make_spot_quote("A", 5, 20),
        make_spot_quote("B", 1, 4),
        make_spot_quote("LATE", 3, 1),
    ]
    requests = [
        make_request(1, ["a", "A", "b", "late"], 2, 6),
        make_request(2, ["late"], 0, 9),
    ]
    requests += [make_request(3, ["a"], 6, 2), make_request(4, ["a"], 0)]
    assert rows_of(
        request_log.portfolio_period_returns, quotes, quote_requests=requests
    ) == to_multiset([(1, 3, 2, 1.5), (2, 1, 0, None)])


def test_portfolio_requests_preserve_duplicate_quotes(rows_of):
    quotes = [
        make_spot_quote("A", 0, 1),
        *[make_spot_quote("A", 600, 2)] * 2,
        make_quote(codneg="A"),
    ]
    requests = [
        make_request(1, ["a", "A"], 1),
        make_request(2, ["a"], end=0),
        make_request(3, ["a"], bdi=["2"]),
    ]
    assert rows_of(
        request_log.batch_ticker_quotes, quotes, quote_requests=requests
    ) == to_multiset(
        (request_id, day(n), "A", "ISINA", *[close] * 4, 1000, 100)
        for request_id, n, close in [(1, 600, 2), (1, 600, 2), (2, 0, 1)]
    )


def test_segment_totals_distinguish_null_codes_from_subtotals(rows_of):
    quotes = [
        make_spot_quote("A", 0, 1),
        make_spot_quote("A", 1, 1, codbdi=None),
        make_spot_quote("B", 0, 1, tpmerc=21),
    ]
    assert rows_of(market_wide.market_segment_totals, quotes) == to_multiset(
        [
            (3, 2022, 10, 2, "VISTA", "LOTE PADRÃO", 1, 1, 10, 1000),
            (3, 2022, 10, None, "VISTA", None, 1, 1, 10, 1000),
            (3, 2022, 21, 2, None, "LOTE PADRÃO", 1, 1, 10, 1000),
            (2, 2022, 10, None, "VISTA", None, 2, 1, 20, 2000),
            (2, 2022, 21, None, None, None, 1, 1, 10, 1000),
            (1, 2022, None, None, None, None, 3, 2, 30, 3000),
            (0, None, None, None, None, None, 3, 2, 30, 3000),
        ]
    )


def test_liquidity_features_are_means_of_logarithms(rows_of):
    quotes = [
        make_spot_quote("A", 0, 1, voltot=10, totneg=1),
        make_spot_quote("A", 1, 1, voltot=1000, totneg=4),
    ]
    quotes += [make_spot_quote("A", 2, 1, voltot=0), *[make_spot_quote("B", 0, 1)] * 2]
    ln = {number: round(math.log(number), 6) for number in (2, 10, 100, 1000)}
    assert rows_of(estimates.liquidity_clusters, quotes) == to_multiset(
        [("A", ln[2], ln[100], ln[2], 1), ("B", 0, ln[1000], ln[10], 2)]
    )


def test_correlated_tickers_are_paired(rows_of):
    random_prices = np.random.default_rng(0).integers(50, 150, size=(2, 40)).tolist()
    closes_by_ticker = {
        "A": random_prices[0],
        "TWICE": [2 * close for close in random_prices[0]],
        "OTHER": random_prices[1],
    }
    closes_by_ticker["SELDOM"] = random_prices[0][:20]
    quotes = [
        make_spot_quote(t, n, close)
        for t, closes in closes_by_ticker.items()
        for n, close in enumerate(closes)
    ]
    assert rows_of(estimates.correlated_ticker_pairs, quotes) == to_multiset(
        [("A", "TWICE", 1)]
    )


def test_ticker_suffix_and_sketch_plans_use_one_shuffle_and_no_collect_set(
    spark, messy_dir
):
    sketches_df = build_monthly_ticker_sketches(Inputs(spark, messy_dir).quotes())
    for result_df in (query_steps.equity_ticker_suffix(spark, messy_dir), sketches_df):
        plan = get_physical_plan(result_df, "simple")
        assert plan.count("Exchange") == 1 and "collect_set" not in plan
