"""Run array kernels over the texts of a DataFrame, in chunks of bounded size."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.support.arrays import encode_varints, decode_varints
from quotelake.llm.support.frames import get_shuffle_partitions, unused_column_name
from quotelake.llm.support.tokens import CHUNK_BYTES, split_batch
from quotelake.workspace import distribute_package

Columns = Sequence[pa.Array | np.ndarray | list]
Kernel = Callable[[pa.RecordBatch], Columns]

_TABLE_SLICES = 32
# One task per group, up to this multiple of the shuffle partitions; beyond it, groups share tasks.
_TASKS_PER_PARTITION = 2


def map_batches(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in `schema` order."""
    distribute_package(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    return rows.mapInArrow(
        lambda batches: map(build_batch, partition_fn(batches)), schema
    )


def map_chunks(
    rows: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Map each chunk of `rows` to any number of rows of `schema`. Requires a ``text`` column."""
    return map_batches(
        rows, lambda batches: map(kernel, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    rows: DataFrame, key: str, count: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel` to each of the groups ``0 .. count - 1``. Each must fit in a task's memory."""
    distribute_package(rows.sparkSession)
    build_batch = _make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(kernel(pa.concat_batches(group.to_batches()))))

    num_partitions = min(count, _TASKS_PER_PARTITION * get_shuffle_partitions(rows))
    return (
        rows.repartitionById(num_partitions, key)
        .groupBy(key)
        .applyInArrow(process_group, schema)
    )


def with_computed_columns(
    rows: DataFrame, kernel: Kernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes from chunks of the named `inputs`.

    One input must be named ``text``. Only the inputs are serialized from the JVM to Python.
    """
    distribute_package(rows.sparkSession)
    build_batch = _make_batch_builder(schema)
    input_names = list(inputs)

    def compute(*columns: pa.Array) -> pa.Array:
        outputs = map(kernel, split_batch(pa.record_batch(list(columns), input_names)))
        return pa.concat_arrays(
            [build_batch(output).to_struct_array() for output in outputs]
        )

    output_schema = StructType.fromDDL(schema)
    # Marked nondeterministic so that a filter on the result does not run the kernel a second time.
    kernel_udf = F.arrow_udf(compute, output_schema).asNondeterministic()
    result_col = unused_column_name(rows, "computed")
    return (
        rows.withColumn(result_col, kernel_udf(*inputs.values()))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def aggregate_counts(
    rows: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum integer counts over all rows into an array of fixed shape.

    ``update_fn(counts, chunk)`` updates a task's partial counts in place. A second stage sums them
    slice by slice, so the driver collects a single array regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(shape, np.int64)
        for chunk in iter_chunks(batches):
            update_fn(partial_counts, chunk)
        for slice_id, slice_counts in enumerate(
            np.array_split(partial_counts.ravel(), _TABLE_SLICES)
        ):
            if slice_counts.any():
                yield [slice_id], [encode_varints(slice_counts)[0]]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            for slice_id, packed in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] += decode_varints(packed.as_py())
        yield list(totals), [
            encode_varints(slice_counts)[0] for slice_counts in totals.values()
        ]

    schema = "slice int, counts binary"
    merged_df = map_batches(
        map_batches(rows, count_partition, schema).repartition("slice"),
        merge_counts,
        schema,
    )
    counts = np.zeros(shape, np.int64)
    slices = np.array_split(counts.ravel(), _TABLE_SLICES)
    for slice_id, packed in merged_df.collect():
        slices[slice_id] += decode_varints(packed)
    return counts


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, chunk_bytes)


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(
        values: pa.Array | np.ndarray | list, field: pa.Field
    ) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema)), schema=arrow_schema
    )
