"""Black-Scholes implied volatility as a column function.

Spark expressions have no normal CDF or iteration, so root finding runs on batches in NumPy.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0

# The tick size is one cent, so a price within half a cent of the model price at either
# volatility bound does not determine a volatility.
PRICE_MARGIN = 0.005

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def implied_volatility(
    price: Column,
    spot: Column,
    strike: Column,
    years: Column,
    is_call: Column,
    rate: float,
) -> Column:
    """Compute the annualized implied volatility of a European option, assuming no dividends.

    Returns null if the spot price is missing, the time to expiry is not positive, or no volatility
    within the bounds produces `price`.
    """
    time_to_expiry = F.when(years > 0, years)
    arguments = (
        price,
        spot,
        strike * F.exp(-rate * time_to_expiry),
        time_to_expiry,
        F.when(is_call, 1).otherwise(-1),
    )
    return F.arrow_udf(_solve_batch, "double")(
        *(column.cast("double") for column in arguments)
    )


def normal_cdf(x: np.ndarray) -> np.ndarray:
    z = np.abs(x)
    tail = (
        np.exp(-z * z / 2)
        * np.polyval(_TAIL_NUMERATOR, z)
        / np.polyval(_TAIL_DENOMINATOR, z)
    )
    return np.where(x > 0, 1 - tail, tail)


def _solve_batch(*columns: pa.Array) -> pa.Array:
    price, *rest = (column.to_numpy(zero_copy_only=False) for column in columns)
    options = np.array(rest)
    min_price, max_price = (
        _compute_price_and_vega(bound, options)[0]
        for bound in (MIN_VOLATILITY, MAX_VOLATILITY)
    )
    solvable = (price > min_price + PRICE_MARGIN) & (price < max_price - PRICE_MARGIN)
    volatility = np.zeros(len(price))
    volatility[solvable] = _find_roots(price[solvable], options[:, solvable])
    return pa.array(volatility, mask=~solvable)


def _compute_price_and_vega(
    volatility: np.ndarray | float, options: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model price and vega, its derivative with respect to volatility."""
    spot, discounted_strike, years, sign = options
    total_vol = volatility * np.sqrt(years)
    d1 = np.log(spot / discounted_strike) / total_vol + total_vol / 2
    price = spot * normal_cdf(sign * d1) - discounted_strike * normal_cdf(
        sign * (d1 - total_vol)
    )
    return sign * price, spot * np.exp(-d1 * d1 / 2) * np.sqrt(years / (2 * np.pi))


def _find_roots(price: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Solve with Newton's method, falling back to bisection when a step would leave the bracket."""
    low = np.full_like(price, MIN_VOLATILITY)
    high = np.full_like(price, MAX_VOLATILITY)
    roots = np.full_like(price, 0.5)
    active_indices = np.arange(len(price))
    for _ in range(_MAX_ITERATIONS):
        guess = roots[active_indices]
        model_price, vega = _compute_price_and_vega(guess, options[:, active_indices])
        residual = model_price - price[active_indices]
        low = np.where(residual < 0, guess, low)
        high = np.where(residual < 0, high, guess)
        newton = guess - residual / np.maximum(vega, 1e-200)
        roots[active_indices] = np.where(
            (low <= newton) & (newton <= high), newton, (low + high) / 2
        )
        unconverged = np.abs(roots[active_indices] - guess) > _TOLERANCE
        active_indices = active_indices[unconverged]
        low = low[unconverged]
        high = high[unconverged]
        if not len(active_indices):
            break
    return roots
