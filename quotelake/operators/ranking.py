"""Row numbers, ranks, running totals and medians over groups of any size.

A window would sort each group in a single task. These operators instead range-partition the rows
evenly, aggregate each partition independently, and combine only the partition totals in one task.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.ordering import ascending
from quotelake.operators.joins import join_null_safe
from quotelake.workspace import checkpoint, distribute_package


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order."""
    partitioned = checkpoint(
        _range_partition(df, order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .selectExpr("_slice", "sum(_size) OVER (ORDER BY _slice) - _last_id AS _shift")
    )
    # Safe to broadcast: there is one offset per partition.
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(output_col, F.expr("_id + _shift"))
        .select(*df.columns, output_col)
    )


def sort_with_rank(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Sort by the keys, nulls last, and add a 1-based rank with gaps after ties, like SQL RANK."""
    # Salting lets the sort spread a skewed key, even exact duplicates, over several partitions.
    salts = {
        "_content": F.xxhash64(*df.columns),
        "_copy": F.monotonically_increasing_id(),
    }
    numbered = with_row_number(
        df.withColumns(salts), [*ascending(*keys), *salts], "_position"
    )
    # Only a partition's first key can start in an earlier one, so broadcast one key per partition.
    first_key = F.min_by(F.struct(*keys), "_position").alias("key")
    boundary_keys = (
        numbered.groupBy(F.spark_partition_id()).agg(first_key).select("key.*")
    )
    boundary_ranks = (
        join_null_safe(numbered, F.broadcast(boundary_keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min("_position").alias("_first"))
    )
    initial_ranks = join_null_safe(
        numbered, F.broadcast(boundary_ranks), keys, "left"
    ).select(*df.columns, F.coalesce("_first", "_position").alias(output_col))
    distribute_package(df.sparkSession)
    return initial_ranks.mapInArrow(
        partial(_assign_tied_ranks, keys=keys, rank=output_col), initial_ranks.schema
    )


def with_running_totals(
    df: DataFrame,
    period_col: str,
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` and ``overall_<amount>`` totals within each period.

    `period_col` must be non-null and low-cardinality, such as a date. `order_by` must uniquely
    order the rows within each period.
    """
    partitioned = checkpoint(_range_partition(df, [period_col, *order_by]))
    period_window = f"PARTITION BY {period_col}"
    offsets = (
        partitioned.groupBy(period_col, "_slice")
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .selectExpr(
            period_col,
            "_slice",
            *(
                f"sum({c}) OVER ({period_window} ORDER BY _slice) - {c} AS _before_{c}"
                for c in amount_cols
            ),
            *(f"sum({c}) OVER ({period_window}) AS overall_{c}" for c in amount_cols),
        )
    )
    partition_window = (
        Window.partitionBy(period_col, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{c}": F.col(f"_before_{c}") + F.sum(c).over(partition_window)
        for c in amount_cols
    }
    # Safe to broadcast: ranges are contiguous, so there are fewer offsets than partitions + dates.
    return (
        partitioned.join(F.broadcast(offsets), [period_col, "_slice"])
        .withColumns(running_totals)
        .drop("_slice", *(f"_before_{name}" for name in amount_cols))
    )


def exact_median(
    df: DataFrame, period_col: str, value_col: str, count_as: str = ""
) -> DataFrame:
    """Compute the exact ``median`` of a non-null column for each period.

    For an even count, the two middle values are averaged. If `count_as` is set, also return the
    number of values in a column of that name.
    """
    count_aggs = [F.max("overall_n").alias(count_as)] if count_as else []
    value_counts = df.groupBy(period_col, value_col).agg(F.count("*").alias("n"))
    return (
        with_running_totals(value_counts, period_col, [value_col], ["n"])
        .filter("2 * running_n >= overall_n AND 2 * (running_n - n) <= overall_n")
        .groupBy(period_col)
        .agg(F.avg(value_col).alias("median"), *count_aggs)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows and add their partition ID. Range bounds are sampled, so checkpoint before reuse."""
    return df.orderBy(*order_by).withColumn("_slice", F.spark_partition_id())


def _assign_tied_ranks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rank: str
) -> Iterator[pa.RecordBatch]:
    """Propagate each key's first rank to its tied rows in a sorted partition, without a shuffle."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        encoded_keys = [
            combined[key].dictionary_encode(null_encoding="encode").indices
            for key in keys
        ]
        is_group_start = np.diff(np.array(encoded_keys), prepend=-1).any(axis=0)
        ranks = combined[rank].take(
            np.maximum.accumulate(np.arange(len(combined)) * is_group_start)
        )
        combined = combined.set_column(
            combined.schema.get_field_index(rank), combined.field(rank), ranks
        )
        yield combined[len(carryover) :]
        carryover = [combined[-1:]]
