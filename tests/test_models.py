"""Validate estimates and models against exact results, injected effects and held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.models.adjustment import compute_adjusted_closes
from quotelake.models.anomalies import score_anomalies
from quotelake.models.bulletin import predict_bulletin_codes
from quotelake.models.correlation import find_correlated_pairs
from quotelake.models.factors import compute_return_factors
from quotelake.models.forecast import compute_forecast_errors, forecast_traded_value
from quotelake.models.liquidity import FEATURES, assign_liquidity_tiers
from quotelake.models.return_series import ReturnSeries, build_return_series
from quotelake.models.sketches import (
    build_monthly_ticker_sketches,
    estimate_distinct_tickers,
    approx_traded_value_quantiles,
)
from quotelake.plans import corporate_actions, derivatives, estimates
from quotelake.plans._sql import HAS_KEY, RATIOS
from quotelake.sources.inputs import Inputs
from tests.builders import (
    day,
    collect_as_dicts,
    make_dataframe,
    make_quote,
    read_rows,
    make_spot_quote,
)
from tests.comparison import to_multiset, run_sql


def center_and_normalize_rows(matrix):
    centered = matrix - matrix.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def make_return_series(spark, matrix):
    rows = [{"codneg": f"{n:05d}", "series": list(row)} for n, row in enumerate(matrix)]
    vectors_df = make_dataframe(spark, rows, "codneg string, series array<double>")
    return ReturnSeries(
        vectors_df, len(matrix), [day(n) for n in range(matrix.shape[1])]
    )


def generate_random_walk(length, seed=0):
    return 100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum())


def test_approx_distinct_tickers_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT tpmerc, grain, IF(grain = 'all', NULL, date_trunc(grain, data_pregao)::DATE),
               count(DISTINCT codneg)
        FROM quotes, (VALUES ('month'), ('year'), ('all')) g(grain) WHERE {HAS_KEY} GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3] for row in to_multiset(run_sql(exact_sql, data_dir).to_pylist())
    }
    rows = estimates.approx_distinct_tickers(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(exact_counts.keys())
    assert all(
        row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2) for row in rows
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    quotes_df = spark.range(600_000).selectExpr(
        "10 AS tpmerc",
        "date_add(DATE '2022-01-01', int(id % 59)) AS data_pregao",
        "string(id DIV 3) AS codneg",
        "CAST(9999999999999999.99 - id * 0.02 AS decimal(18, 2)) AS voltot",
    )
    overall = (
        estimate_distinct_tickers(build_monthly_ticker_sketches(quotes_df))
        .where("grain = 'all'")
        .first()
    )
    assert overall.ticker_estimate == pytest.approx(200_000, rel=0.05)
    for row in approx_traded_value_quantiles(quotes_df).collect():
        count_above, remainder = divmod(10**18 - 1 - int(row.voltot_estimate * 100), 2)
        assert remainder == 0
        assert 1 - count_above / 600_000 == pytest.approx(row.pct / 100, abs=0.005)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "quotes"):
        if None not in (row["data_pregao"], row["tpmerc"], row["voltot"]):
            groups[row["data_pregao"].year, row["tpmerc"]].append(row["voltot"])
    quantiles = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(groups)
    for year, market, pct, count, estimate in quantiles:
        values = groups[year, market]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (pct / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (pct / 100 - 0.005) * count - 1
        )


@pytest.mark.parametrize("min_percent", [80, 30])
def test_return_series_match_pandas_pivot(spark, data_dir, min_percent):
    ratios_pdf = run_sql(RATIOS, data_dir).to_pandas()
    wide_pdf = np.log(
        ratios_pdf.pivot(index="codneg", columns="data_pregao", values="ratio").iloc[
            :, 1:
        ]
    )
    wide_pdf = wide_pdf[
        100 * wide_pdf.count(axis=1) >= min_percent * wide_pdf.shape[1]
    ].fillna(0)
    wide_pdf = wide_pdf[wide_pdf.nunique(axis=1) > 1]

    series = build_return_series(Inputs(spark, data_dir).quotes(), min_percent)
    rows = sorted(series.vectors.collect())
    assert series.dates == list(wide_pdf.columns)
    assert [row.codneg for row in rows] == list(wide_pdf.index) != []
    np.testing.assert_allclose(
        [row.series for row in rows],
        center_and_normalize_rows(wide_pdf.values),
        atol=1e-12,
    )


@pytest.mark.parametrize("tile_size", [1000, 5])
def test_finds_correlated_pairs_near_threshold(spark, tile_size):
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(40, 200)).repeat(10, axis=0)
    matrix = center_and_normalize_rows(
        np.vstack(
            [
                sector_returns + rng.normal(0, 0.5, sector_returns.shape),
                sector_returns[:10],
            ]
        )
    )
    exact_correlations = matrix @ matrix.T
    true_pairs = set(zip(*np.nonzero(np.triu(exact_correlations, 1) >= 0.8)))

    rows = find_correlated_pairs(
        make_return_series(spark, matrix), tile_size=tile_size
    ).collect()
    pairs = {(int(a), int(b)): correlation for a, b, correlation in rows}
    assert len(pairs) == len(rows) >= 0.99 * len(true_pairs) > 500
    assert set(pairs) <= true_pairs
    assert all(
        value == pytest.approx(exact_correlations[pair])
        for pair, value in pairs.items()
    )


@pytest.mark.parametrize("shape", [(500, 400), (3, 4), (4, 120)], ids=str)
def test_factor_explained_variance_matches_rank_three_svd(spark, shape):
    matrix = center_and_normalize_rows(np.random.default_rng(0).normal(size=shape))
    factors_pdf = compute_return_factors(make_return_series(spark, matrix)).toPandas()
    factors = factors_pdf.pivot(
        index="factor_no", columns="data_pregao", values="factor_value"
    ).values
    explained_shares = factors_pdf.groupby("factor_no").explained_share.first().values
    optimal_shares = np.linalg.svd(matrix, compute_uv=False)[:3] ** 2 / len(matrix)

    np.testing.assert_allclose(factors @ factors.T, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        explained_shares, ((matrix @ factors.T) ** 2).mean(axis=0), atol=1e-9
    )
    assert list(explained_shares) == sorted(explained_shares, reverse=True)
    assert explained_shares.sum() >= 0.999 * optimal_shares.sum()


def test_tickers_are_assigned_to_nearest_tier_centroid(spark, data_dir):
    tiers_pdf = estimates.liquidity_clusters(spark, data_dir).toPandas()
    features = tiers_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(tiers_pdf.tier).mean()
    distances = np.linalg.norm(
        scaled_features.values[:, None] - centroids.values, axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.log_value.is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == tiers_pdf.tier).mean() >= 0.95


@pytest.mark.parametrize("values", [[10], [10, 99], [10, 11, 12, 13, 10**9]], ids=str)
def test_assigns_one_tier_per_distinct_value_at_low_cardinality(spark, values):
    quotes = [
        make_spot_quote(f"T{n}", 0, 1, voltot=v)
        for n, v in enumerate([*values, *[10] * 300])
    ]
    tiers = {
        row.codneg: row.tier
        for row in assign_liquidity_tiers(make_dataframe(spark, quotes)).collect()
    }
    assert [tiers[f"T{n}"] for n in range(len(values))] == list(
        range(1, len(values) + 1)
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir, lake):
    forecasts_df = estimates.traded_value_forecast(spark, sample_dir, lake.root)
    errors = spark.read.parquet(f"{lake.root}/reports/forecast").first()
    assert errors == pytest.approx(compute_forecast_errors(forecasts_df).first())
    assert errors.forecast_rmse < 0.95 * errors.previous_value_rmse

    is_perturbed = F.col("data_pregao") >= date(2023, 6, 1)
    quotes_df = Inputs(spark, sample_dir).quotes()
    perturbed_df = quotes_df.withColumn(
        "voltot", F.when(is_perturbed, 7).otherwise(1) * F.col("voltot")
    )
    first_perturbed_date = (
        quotes_df.where(is_perturbed).agg(F.min("data_pregao")).first()[0]
    )
    original_forecasts, perturbed_forecasts = (
        {
            row[:2]: row.forecast
            for row in df.collect()
            if row.data_pregao <= first_perturbed_date
        }
        for df in (
            forecasts_df,
            forecast_traded_value(perturbed_df, estimates.TEST_START_DATE),
        )
    )
    assert perturbed_forecasts == pytest.approx(original_forecasts)


def test_forecast_falls_back_to_historical_mean_without_training_data(spark):
    quotes_df = make_dataframe(
        spark, [make_spot_quote("A", n, 1, voltot=10**n) for n in range(7)]
    )
    forecasts = sorted(forecast_traded_value(quotes_df, day(0)).collect())
    assert [row.forecast / np.log(10) for row in forecasts] == pytest.approx([2, 2.5])


def test_bulletin_codes_beat_per_market_majority_baseline(spark, sample_dir, lake):
    code_counts = defaultdict(Counter)
    for row in read_rows(sample_dir, "quotes"):
        if (
            row["codbdi"] is not None
            and (row["data_pregao"] or date.max) < estimates.TEST_START_DATE
        ):
            code_counts[row["tpmerc"]][row["codbdi"]] += 1
    baseline_codes = {
        market: counts.most_common(1)[0][0] for market, counts in code_counts.items()
    }
    rows = estimates.infer_bulletin_codes(spark, sample_dir, lake.root).collect()
    labeled_rows = [row for row in rows if row.codbdi is not None]
    reported_error_rate = (
        spark.read.parquet(f"{lake.root}/reports/codes").first().error_rate
    )
    assert reported_error_rate == pytest.approx(
        np.mean([row.predicted_codbdi != row.codbdi for row in labeled_rows])
    )
    assert all(row.predicted_codbdi is not None for row in rows)
    assert 2 * sum(row.predicted_codbdi != row.codbdi for row in labeled_rows) <= sum(
        baseline_codes.get(row.tpmerc) != row.codbdi for row in labeled_rows
    )


def test_bulletin_codes_fall_back_to_coarser_features(spark):
    equity_quote = make_spot_quote("AAAA3", 0, 1, especi="ON")
    train_quotes = [
        equity_quote,
        equity_quote,
        make_spot_quote("FUND11", 0, 1, especi="CI", codbdi=12),
    ]
    test_quotes = [
        make_spot_quote("FUND11", 9, 1, codbdi=99),
        make_spot_quote("NEWF11", 9, 1, especi="CI  ED", codbdi=99),
        make_spot_quote("ELSE3", 0, 1, tpmerc=21, codbdi=None),
    ]
    predictions_df = predict_bulletin_codes(
        make_dataframe(spark, train_quotes + test_quotes * 2), day(5)
    )
    assert to_multiset(
        predictions_df.select("codneg", "predicted_codbdi")
    ) == to_multiset([("FUND11", 12), ("NEWF11", 12), ("ELSE3", 2)])


def test_adjustment_reverses_injected_corporate_actions(spark):
    true_closes = generate_random_walk(100)
    events = {20: 1 / 3, 50: 0.95, 70: 10}
    quotes, scale = [], 1.0
    for n, close in enumerate(true_closes):
        scale *= events.get(n, 1)
        quote_factor = 1000 if n < 35 else 1
        open_price, close = (
            round(p * scale * quote_factor, 2)
            for p in (true_closes[max(n - 1, 0)], close)
        )
        prices = {
            "preabe": open_price,
            "premin": min(open_price, close),
            "premax": max(open_price, close),
        }
        # The quote factor and distribution number are sometimes missing, as in real files.
        fields = {
            "fatcot": {0: None, 10: 0}.get(n, quote_factor),
            "dismes": (
                None if n == 19 else 100 + sum(n >= event_day for event_day in events)
            ),
        }
        quotes.append(
            make_spot_quote(
                "OLD3" if n < 60 else "NEW3", n, close, codisi="X", **prices, **fields
            )
        )

    rows = collect_as_dicts(
        compute_adjusted_closes(make_dataframe(spark, quotes + quotes[:9])).orderBy(
            "data_pregao"
        )
    )
    event_kinds = {
        n: row["event_kind"] for n, row in enumerate(rows) if row["event_kind"]
    }
    assert event_kinds == {20: "split", 50: "dividend", 70: "reverse_split"}
    np.testing.assert_allclose(
        [row["adjusted_close"] for row in rows], true_closes * scale, 1e-3
    )


def test_detects_events_from_noisy_opens_without_false_positives(spark):
    rng = np.random.default_rng(0)
    events = {40: 0.93, 80: 2 / 3, 120: 1 / 7}
    quotes, close = [], 500.0
    for n in range(200):
        open_price = close * events.get(n, 1) * rng.lognormal(0, 0.005)
        close = open_price * rng.lognormal(0, 0.02)
        prices = {
            "preabe": open_price,
            "premin": min(open_price, close),
            "premax": max(open_price, close),
        }
        # Every fourth session has a distribution, but almost none of them affect the price.
        quotes.append(make_spot_quote("A", n, close, dismes=n // 4, **prices))
    rows = collect_as_dicts(
        compute_adjusted_closes(make_dataframe(spark, quotes)).orderBy("data_pregao")
    )
    ratios = {
        n: row["event_ratio"] for n, row in enumerate(rows) if row["event_ratio"] != 1
    }
    assert ratios == {40: pytest.approx(0.93, abs=0.015)} | {
        n: pytest.approx(events[n]) for n in (80, 120)
    }


def test_price_drop_without_distribution_is_not_adjusted(spark):
    quotes_df = make_dataframe(
        spark, [make_spot_quote("A", n, 100 if n < 5 else 50) for n in range(10)]
    )
    assert {
        row.adjustment_factor for row in compute_adjusted_closes(quotes_df).collect()
    } == {1}


def test_injected_anomalies_score_highest(spark):
    traded_values = np.random.default_rng(1).lognormal(10, 0.3, 200)
    closes = generate_random_walk(200) * np.where(np.arange(200) < 120, 1, 0.5)
    quotes = [
        make_spot_quote("A", n, closes[n], voltot=traded_values[n]) for n in range(200)
    ]
    quotes[30] = make_spot_quote("A", 30, closes[30] * 10, voltot=traded_values[30])
    quotes[60] = make_spot_quote(
        "A", 60, closes[60], voltot=traded_values[60], preult=0
    )
    quotes[90] = make_spot_quote("A", 90, closes[90], voltot=traded_values[90] * 1000)
    quotes[150] = make_spot_quote(
        "A", 150, closes[150], voltot=traded_values[150], premax=closes[150] * 0.9
    )

    scores = score_anomalies(
        make_dataframe(
            spark, [*quotes, quotes[0], make_quote(), make_spot_quote("B", 0, 5)]
        )
    ).collect()
    assert len(scores) == 203
    assert {
        row.data_pregao: row.main_cause for row in scores if row.anomaly_score > 5
    } == {
        day(30): "price",
        day(60): "price",
        day(90): "turnover",
        day(150): "range",
    }


def test_price_score_does_not_saturate_for_extreme_outliers(spark):
    quotes = [make_spot_quote("A", n, {10: 1e4, 20: 1e8}.get(n, 10)) for n in range(40)]
    scores = score_anomalies(make_dataframe(spark, quotes)).collect()
    *_, second_highest, highest = sorted(row.price_score for row in scores)
    assert highest > second_highest > 100


@pytest.mark.parametrize(
    "query",
    [
        corporate_actions.adjusted_closes,
        corporate_actions.reconcile_corporate_actions,
        corporate_actions.momentum_backtest,
        derivatives.volatility_surfaces,
        estimates.quote_anomaly_scores,
        estimates.traded_value_forecast,
        estimates.return_factors,
    ],
)
def test_model_outputs_are_finite_on_messy_quotes(spark, messy_dir, query):
    rows = query(spark, messy_dir).collect()
    float_values = [value for row in rows for value in row if isinstance(value, float)]
    assert float_values and np.isfinite(float_values).all()
