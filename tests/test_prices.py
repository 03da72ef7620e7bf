"""Tests for numerical edge cases in price calculations and for implied volatility."""

import math
import random
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotelake.functions.black_scholes import normal_cdf
from quotelake.functions.ordering import exact_fraction_key
from quotelake.models.surfaces import (
    SURFACE_COEFFICIENTS,
    fit_surfaces,
    surface_volatility,
)
from quotelake.operators.breadth import ticker_betas, top_movers
from quotelake.operators.options import implied_volatilities, years_to_expiry
from quotelake.operators.prices import max_drawdowns, rolling_indicators
from quotelake.plans import derivatives
from quotelake.sources.inputs import Inputs
from tests.builders import (
    day,
    collect_as_dicts,
    make_dataframe,
    make_quote,
    make_spot_quote,
)

# Successive prices whose two ratios are equal as doubles, but not as fractions.
NEAR_MAX_PRICES = ("99999999999.97", "99999999999.98", "99999999999.99")


def compute_black_scholes_price(spot_price, strike, years, volatility, is_call):
    total_vol = volatility * math.sqrt(years)
    discounted_strike = strike * math.exp(-0.1 * years)
    d1 = math.log(spot_price / discounted_strike) / total_vol + total_vol / 2
    sign, cdf = 1 if is_call else -1, NormalDist().cdf
    return sign * (
        spot_price * cdf(sign * d1) - discounted_strike * cdf(sign * (d1 - total_vol))
    )


def test_fraction_keys_preserve_exact_sort_order(spark):
    prices = [*NEAR_MAX_PRICES, "0.01", "0.02", "0.03", "33333333333.33", "1"]
    pairs_df = make_dataframe(
        spark, [make_quote(preult=a, premax=b) for a in prices for b in prices]
    )
    rows = pairs_df.select(
        exact_fraction_key("preult", "premax"), "preult", "premax"
    ).collect()
    keyed_fractions = sorted(
        {(tuple(key), Fraction(a) / Fraction(b)) for key, a, b in rows}
    )
    assert all(
        x[0] < y[0] and x[1] < y[1]
        for x, y in zip(keyed_fractions, keyed_fractions[1:])
    )


def test_top_movers_and_drawdowns_use_exact_comparison(spark):
    low, middle, high = NEAR_MAX_PRICES
    rising_quotes = [
        make_spot_quote("A", 0, middle),
        make_spot_quote("A", 1, high),
        make_spot_quote("B", 0, low),
        make_spot_quote("B", 1, middle),
    ]
    assert (
        top_movers(make_dataframe(spark, rising_quotes), places=1).first().codneg == "B"
    )

    closes = ["49999999999.99", "0.01", "99999999999.99", "0.02", high]
    drawdown = max_drawdowns(
        make_dataframe(
            spark, [make_spot_quote("A", *item) for item in enumerate(closes)]
        )
    ).first()
    assert drawdown[2:] == (day(2), day(3), day(4))


@pytest.mark.parametrize(("span", "high_span"), [(20, 252), (2, 1), (5, 7)])
def test_rolling_indicators_match_pandas_on_long_series(spark, span, high_span):
    closes = pd.Series(np.random.default_rng(0).integers(1, 10**6, 10_000) / 100)
    quotes_df = make_dataframe(
        spark, [make_spot_quote("A", *item) for item in closes.items()]
    )
    result_pdf = (
        rolling_indicators(quotes_df, span, high_span).orderBy("data_pregao").toPandas()
    )
    ema = closes.ewm(span=span, adjust=False).mean()
    np.testing.assert_allclose(result_pdf[f"ema_{span}"], ema, rtol=1e-11)
    np.testing.assert_allclose(
        result_pdf[f"mean_{span}"], closes.rolling(span).mean(), rtol=1e-11
    )
    highs = closes.rolling(high_span, min_periods=1).max()
    np.testing.assert_array_equal(result_pdf[f"high_{high_span}"].astype(float), highs)


def test_beta_and_correlation_handle_zero_variance(spark):
    def compute_betas(**closes_by_ticker):
        quotes = [
            make_spot_quote(ticker, n, closes[n % 2])
            for ticker, closes in closes_by_ticker.items()
            for n in range(25)
        ]
        return {
            row.codneg: row[2:]
            for row in ticker_betas(make_dataframe(spark, quotes)).collect()
        }

    assert compute_betas(A=(1, 2), B=(3, 3), C=(7, 7))["A"] == (None, None)
    volatile_market_stats = compute_betas(A=(1, 2), B=(3, 6), C=(7, 7))
    assert volatile_market_stats["C"] == (0, None)
    assert volatile_market_stats["A"] == pytest.approx((1, 1))


def test_normal_cdf_matches_erfc_reference():
    x = np.linspace(-40, 40, 4001)
    expected = [math.erfc(-value / math.sqrt(2)) / 2 for value in x]
    np.testing.assert_allclose(normal_cdf(x), expected, rtol=0, atol=1e-15)


def test_implied_volatilities_reproduce_option_prices(spark, data_dir):
    solved_count = 0
    for row in collect_as_dicts(derivatives.implied_volatility(spark, data_dir)):
        years = (row["datven"] - row["data_pregao"]).days / 365
        close = float(row["preult"])
        pricing_args = (float(row["spot_price"] or 0), float(row["preexe"]), years)
        is_call = row["tpmerc"] == 70
        if min(pricing_args) > 0 and (
            compute_black_scholes_price(*pricing_args, 0.01, is_call) + 0.005
            < close
            < compute_black_scholes_price(*pricing_args, 5, is_call) - 0.005
        ):
            solved_count += 1
            assert compute_black_scholes_price(
                *pricing_args, row["implied_vol"], is_call
            ) == pytest.approx(close, 1e-9)
        else:
            assert row["implied_vol"] is None
    assert solved_count


def test_surface_holdout_error_does_not_exceed_flat_baseline(spark, sample_dir):
    quotes_df = Inputs(spark, sample_dir).quotes()
    join_keys = ["codisi", "data_pregao"]
    is_held_out = F.expr("tpmerc != 10 AND pmod(hash(codneg, data_pregao), 5) = 0")
    implied_vols_df = (
        implied_volatilities(quotes_df)
        .where("implied_vol IS NOT NULL")
        .drop("spot_price")
    )
    baseline_df = (
        implied_vols_df.where(~is_held_out)
        .groupBy(join_keys)
        .agg(F.avg("implied_vol").alias("flat"))
    )
    fitted_error, flat_error = (
        implied_vols_df.where(is_held_out)
        .join(fit_surfaces(quotes_df.where(~is_held_out)), join_keys)
        .join(baseline_df, join_keys)
        .withColumn("fitted", surface_volatility(F.col("preexe"), years_to_expiry()))
        .selectExpr(
            *(f"median(abs(ln({name} / implied_vol)))" for name in ("fitted", "flat"))
        )
        .first()
    )
    assert fitted_error <= min(flat_error, 0.1)


def test_fit_recovers_synthetic_volatility_surface(spark):
    def true_volatility(strike, years):
        k = math.log(strike / 1000) - 0.1 * years
        t = math.sqrt(years) - math.sqrt(30 / 365)
        return 0.3 * math.exp(-0.5 * k + 2 * k * k - 0.2 * t)

    def make_option_quote(isin, strike, days, is_call):
        price = compute_black_scholes_price(
            1000, strike, days / 365, true_volatility(strike, days / 365), is_call
        )
        contract_fields = {
            "tpmerc": 70 if is_call else 80,
            "preexe": strike,
            "datven": day(days),
        }
        return make_spot_quote(
            f"{strike}/{days}", 0, price, codisi=isin, **contract_fields
        )

    rng = random.Random(0)
    option_chain = [
        make_option_quote("ISINA", strike, days, rng.random() < 0.5)
        for strike in range(700, 1400, 20)
        for days in (20, 50, 110, 200)
    ]
    quotes = [
        make_spot_quote("A", 0, 1000),
        *option_chain,
        make_spot_quote("B", 0, 1000),
        make_option_quote("ISINB", 1050, 60, True),
    ]
    out_of_sample_vol = surface_volatility(F.lit(955), F.lit(0.2)).alias("unseen")
    full_chain_fit, single_option_fit = (
        fit_surfaces(make_dataframe(spark, quotes))
        .select("*", out_of_sample_vol)
        .orderBy("codisi")
        .collect()
    )

    assert [full_chain_fit[name] for name in SURFACE_COEFFICIENTS] == pytest.approx(
        [-0.5, 2, -0.2, 0], abs=0.02
    )
    assert full_chain_fit.unseen == pytest.approx(true_volatility(955, 0.2), rel=1e-3)
    assert full_chain_fit.fit_error < 0.01
    assert single_option_fit.unseen == pytest.approx(
        true_volatility(1050, 60 / 365), rel=1e-3
    )
