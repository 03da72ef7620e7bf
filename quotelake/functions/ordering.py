"""Sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are below 2**44 cents, so two distinct price ratios differ by more than 2**-88.
# Five 19-bit digits distinguish them, and no intermediate product overflows 63 bits.
_DIGIT_BASE = 2**19
_DIGIT_COUNT = 5


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Spark defaults to nulls first."""
    return [F.asc_nulls_last(name) for name in columns]


def nulls_last_key(*expressions: str) -> Column:
    """Build a composite, nulls-last sort key from SQL expressions, for use in ``min_by``."""
    parts = ", ".join(f"({sql}) IS NULL, {sql}" for sql in expressions)
    return F.expr(f"struct({parts})")


def exact_fraction_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for the ratio of two positive price columns.

    Uses long division because distinct ratios can round to the same floating-point value.
    """
    dividend, divisor = (
        f"CAST({price} * 100 AS bigint)" for price in (numerator, denominator)
    )
    digits = [f"{dividend} DIV {divisor}"]
    for _ in range(_DIGIT_COUNT):
        dividend = f"({dividend} % {divisor} * {_DIGIT_BASE})"
        digits.append(f"{dividend} DIV {divisor}")
    return F.expr(f"struct({', '.join(digits)})")
