"""Predicates on quote rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicate per asset class. Options include exercises, and a quote may match several classes.
ASSET_CLASSES = {
    "equity": "codbdi IN (2, 96) AND tpmerc IN (10, 20)",
    "fii": "codbdi = 12",
    "bdr": "especi RLIKE '(?i)DR'",
    "options": "tpmerc IN (70, 80, 12, 13)",
}


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def has_key() -> Column:
    """True if the trade date, ticker and market type key columns are all non-null."""
    return all_not_null("data_pregao", "codneg", "tpmerc")


def has_valid_close() -> Column:
    """True if the close is positive and lies within the day's range."""
    return F.expr("0 < premin AND premin <= preult AND preult <= premax")


def in_asset_class(asset_class: str) -> Column:
    return F.expr(ASSET_CLASSES[asset_class])


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array with one element per SQL condition: its name if true, otherwise null."""
    cases = ", ".join(f"IF({sql}, '{name}', NULL)" for name, sql in conditions.items())
    return F.expr(f"array({cases})")


def matches_specification(pattern: Column) -> Column:
    """True if the regular expression matches anywhere in ``especi``, ignoring case."""
    return F.regexp_like("especi", F.concat(F.lit("(?iu)"), pattern))


def within(value: str, low: str, high: str) -> Column:
    """True if column `value` is between `low` and `high`, inclusive. Null bounds are ignored."""
    return F.expr(
        f"({low} IS NULL OR {value} >= {low}) AND ({high} IS NULL OR {value} <= {high})"
    )
