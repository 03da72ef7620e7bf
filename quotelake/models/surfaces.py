"""A smooth implied-volatility surface for each underlying and session.

Let k be the log-moneyness, ln(strike / forward), and t the square root of the time to expiry minus
the square root of the 30-day reference tenor, both in years. The surface is

    atm_vol * exp(skew * k + curvature * k**2 + term_slope * t + skew_slope * k * t)

which is positive everywhere. It is fitted by weighted ridge regression. Only sums of products are
shuffled, so an underlying's options never need to be colocated in one partition.
"""

import math
import sys
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.black_scholes import PRICE_MARGIN
from quotelake.operators.options import (
    DAYS_PER_YEAR,
    INTEREST_RATE,
    implied_volatilities,
    years_to_expiry,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SURFACE_COEFFICIENTS = ("skew", "curvature", "term_slope", "skew_slope")
REFERENCE_TENOR_DAYS = 30

# Prior standard deviations of the intercept and each coefficient. Coefficients that cannot be
# distinguished from noise shrink towards zero.
_PRIOR_STDDEVS = (math.inf, 0.2, 1.0, 0.2, 0.5)

# Noise is estimated per surface, pooled with this prior, whose weight is given in quotes.
_PRIOR_NOISE = 0.06
_PRIOR_QUOTE_COUNT = 2
_NOISE_ITERATIONS = 5

# A quote gets half weight when price rounding changes its implied volatility by this fraction.
_HALF_WEIGHT_ERROR = 0.02


def fit_surfaces(quotes: DataFrame, rate: float = INTEREST_RATE) -> DataFrame:
    """Fit one surface per ISIN and session with at least one implied volatility.

    Each row contains ``atm_vol``, the `SURFACE_COEFFICIENTS`, ``spot_price``, ``option_count``, the
    strike and expiry ranges over which the fit is reliable, and ``fit_error``, the weighted root
    mean square of the relative errors.
    """
    years = years_to_expiry()
    regressors = [
        F.lit(1.0),
        *_regressors(F.col("preexe"), years, rate),
        F.log("implied_vol"),
    ]
    pairs = combinations_with_replacement(range(len(regressors)), 2)
    moments = ", ".join(f"sum(weight * x{i} * x{j})" for i, j in pairs)
    return (
        implied_volatilities(quotes, rate)
        .filter("implied_vol IS NOT NULL")
        .withColumns({"years": years, **{f"x{i}": x for i, x in enumerate(regressors)}})
        .withColumn("weight", _regression_weight())
        .groupBy("codisi", "data_pregao", "spot_price")
        .agg(
            F.count("*").alias("option_count"),
            F.min("preexe").alias("min_strike"),
            F.max("preexe").alias("max_strike"),
            F.min("datven").alias("first_expiry"),
            F.max("datven").alias("last_expiry"),
            F.expr(f"array({moments}) AS moments"),
        )
        .withColumn(
            "fit", F.arrow_udf(_solve_normal_equations, "array<double>")("moments")
        )
        .selectExpr(
            "* EXCEPT (moments, fit)",
            "exp(fit[0]) AS atm_vol",
            *(
                f"fit[{i}] AS {name}"
                for i, name in enumerate([*SURFACE_COEFFICIENTS, "fit_error"], 1)
            ),
        )
    )


def surface_volatility(
    strike: Column, years: Column, rate: float = INTEREST_RATE
) -> Column:
    """Evaluate a surface from `fit_surfaces` at the given strike and time to expiry."""
    terms = (
        F.col(name) * x
        for name, x in zip(SURFACE_COEFFICIENTS, _regressors(strike, years, rate))
    )
    return F.col("atm_vol") * F.exp(sum(terms))


def _regressors(strike: Column, years: Column, rate: float) -> list[Column]:
    k = F.log(strike) - F.log("spot_price") - rate * years
    t = F.sqrt(years) - math.sqrt(REFERENCE_TENOR_DAYS / DAYS_PER_YEAR)
    return [k, k * k, t, k * t]


def _regression_weight() -> Column:
    """Return a weight near 1, reduced where price rounding makes implied volatility uncertain."""
    total_vol = "(implied_vol * sqrt(years))"
    density = f"exp(-pow({total_vol} / 2 - x1 / {total_vol}, 2) / 2) / sqrt(2 * pi())"
    sensitivity = (
        f"pow({_HALF_WEIGHT_ERROR}D * double(spot_price) * {density} * {total_vol}, 2)"
    )
    return F.expr(
        f"greatest({sensitivity} / ({sensitivity} + {PRICE_MARGIN**2}D), 1e-6)"
    )


def _solve_normal_equations(moments: pa.Array) -> pa.Array:
    """Solve a batch of normal equations; each result lists the coefficients, then the fit error."""
    batch_size = len(moments)
    coefficient_count = len(_PRIOR_STDDEVS)
    size = coefficient_count + 1
    rows, columns = np.triu_indices(size)
    gram = np.zeros((batch_size, size, size))
    upper_triangle = moments.flatten().to_numpy().reshape(batch_size, len(rows))
    gram[:, rows, columns] = gram[:, columns, rows] = upper_triangle
    total_weight = gram[:, 0, 0]
    degrees_of_freedom = (
        np.maximum(total_weight - coefficient_count, 0) + _PRIOR_QUOTE_COUNT
    )

    noise_variance = np.full(batch_size, _PRIOR_NOISE**2)
    for _ in range(_NOISE_ITERATIONS):
        penalty = noise_variance[:, None, None] * np.diag(np.power(_PRIOR_STDDEVS, -2))
        coefficients = np.linalg.solve(gram[:, :-1, :-1] + penalty, gram[:, :-1, -1:])[
            ..., 0
        ]
        augmented = np.column_stack([coefficients, -np.ones(batch_size)])
        squared_error = np.maximum(
            np.einsum("ni,nij,nj->n", augmented, gram, augmented), 0
        )
        noise_variance = (
            squared_error + _PRIOR_QUOTE_COUNT * _PRIOR_NOISE**2
        ) / degrees_of_freedom

    fits = np.column_stack([coefficients, np.sqrt(squared_error / total_weight)])
    return pa.FixedSizeListArray.from_arrays(fits.ravel(), size).cast(
        pa.list_(pa.float64())
    )
