"""Helpers for null-safe, skewed and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate as the lookup side of a join whose other side may be skewed.

    Adaptive query execution splits skewed partitions only if each side reads directly from its own
    shuffle. Without the hint, an aggregate on the join key would reuse its existing shuffle.
    """
    return aggregated_df.hint("rebalance")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_as_of(
    left: DataFrame, right: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Left-join each `left` row to the latest `right` row for its key on or before its date.

    `right` must have at most one row per key and date. Only the distinct keys and dates of `left`
    are looked up, so window size is bounded by the calendar, however many rows a key has.
    """
    value_cols = [name for name in right.columns if name not in (key_col, date_col)]
    observations = right.select(
        key_col, date_col, F.struct(*value_cols).alias("_values")
    )
    lookup_keys = (
        left.select(key_col, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    fill_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        observations.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_values", F.last("_values", ignorenulls=True).over(fill_window))
        .filter("_asked")
        .select(key_col, date_col, "_values.*")
    )
    return left.join(as_skew_join_lookup(as_of_values), [key_col, date_col], "left")
