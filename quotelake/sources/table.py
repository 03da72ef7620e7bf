"""A Parquet table with an explicit schema and journaled overwrite, append and merge operations."""

import contextlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.errors import MissingTableError
from quotelake.session import with_setting
from quotelake.sources.journal import Journal, OverwriteScope
from quotelake.sources.partitioning import Partitioning
from quotelake.sources.paths import SparkPath, escape_glob

_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Opening a file costs more than writing a small one, so spread small partitions across many tasks.
_MIN_PARTITION_SIZE_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1k",
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A directory of Snappy Parquet files. Committed writes are visible to any Parquet reader."""

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2].removesuffix(".parquet")

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return self._folder.exists()

    def partitions(self) -> list[int]:
        """Return the table's existing partition values."""
        return _list_partitions(self._folder)

    def is_complete(self, partition: int) -> bool:
        """Return whether the partition has the ``_SUCCESS`` marker from a completed `put`."""
        return (self._folder / self._partition_name(partition) / "_SUCCESS").exists()

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in `df`."""
        return [
            row[0] for row in df.selectExpr(self.partitioning.sql).distinct().collect()
        ]

    def falls_in(self, partitions: Collection[int]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return F.expr(self.partitioning.sql).isin(list(partitions))

    def read(self) -> DataFrame:
        """Read all rows, with the partition column last. Raise if the table does not exist.

        If a commit was interrupted, files that have not been moved yet are read from its journal.
        """
        if (journal := Journal.unfinished(self._folder)) and journal.new.exists():
            staged_df = self._scan(journal.new.location)
            if journal.scope is OverwriteScope.TABLE or not self.exists():
                return staged_df
            if journal.scope is OverwriteScope.FILES:
                return staged_df.union(self._scan(self.path))
            other_partitions = set(self.partitions()) - set(
                _list_partitions(journal.new)
            )
            return staged_df.union(self.read_partitions(other_partitions))
        if not self.exists():
            raise MissingTableError(self.name, self.path)
        return self._scan(self.path)

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        try:
            return self.read()
        except MissingTableError:
            return self._no_rows()

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the requested partitions that exist, without listing files in other partitions."""
        existing = sorted(set(partitions) & set(self.partitions()))
        if not existing:
            return self._no_rows()
        paths = (
            escape_glob(f"{self.path}/{self._partition_name(value)}")
            for value in existing
        )
        reader = self.spark.read.schema(self._full_schema).option("basePath", self.path)
        return reader.parquet(*paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, keeping the old data until the new data is written."""
        self._draft(df, OverwriteScope.TABLE).commit()

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table. The write is all-or-nothing, even if interrupted."""
        self._draft(df, OverwriteScope.FILES).commit()

    @contextlib.contextmanager
    def appending(self, df: DataFrame) -> Iterator[DataFrame]:
        """Like `append`, but yield the staged rows and commit once the block succeeds."""
        journal = self._draft(df, OverwriteScope.FILES)
        yield self._scan(journal.new.location)
        journal.commit()

    def rewrite(
        self, transform: Transform, partitions: Collection[int] | None = None
    ) -> None:
        """Apply `transform` to the given partitions, or the whole table, and overwrite them."""
        self.recover()
        if partitions is None:
            self.replace(transform(self.read_or_empty()))
            return
        journal = self._draft(
            transform(self.read_partitions(partitions)), OverwriteScope.PARTITIONS
        )
        if affected_partitions := set(partitions) & set(self.partitions()):
            for empty_partition in affected_partitions - set(
                _list_partitions(journal.new)
            ):
                (journal.new / self._partition_name(empty_partition)).make_folder()
        journal.commit()

    def merge(self, df: DataFrame, merge_fn: Transform) -> None:
        """Upsert `df` into the table, reading only the affected partitions.

        `merge_fn` reduces the new and existing rows to one per key. If duplicate rows do not change
        its result, the merge is idempotent and safe to retry after a failure.
        """
        self.recover()
        df = df.select(self.columns)
        partitions = self.partitions_of(df) if self.partitions() else None
        self.rewrite(
            lambda existing: merge_fn(df.union(existing.select(self.columns))),
            partitions,
        )

    def put(self, partition: int, df: DataFrame) -> None:
        """Overwrite a single partition with `df`. The write is idempotent."""
        writer = self._writer(df.selectExpr(*self.columns), self.sort_by)
        with self._journal(OverwriteScope.PARTITIONS) as journal:
            writer.parquet((journal.new / self._partition_name(partition)).location)
        journal.commit()

    def recover(self) -> None:
        """Complete any commit that was interrupted while moving its files."""
        if journal := Journal.unfinished(self._folder):
            journal.recover()

    @cached_property
    def _folder(self) -> SparkPath:
        return SparkPath(self.spark, self.path)

    @property
    def _full_schema(self) -> str:
        return self.schema + (
            f", {self.partitioning.column} int" if self.partitioning else ""
        )

    def _partition_name(self, partition: int) -> str:
        return f"{self.partitioning.column}={partition}"

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._full_schema).parquet(escape_glob(path))

    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty.
        return self.spark.createDataFrame([], self._full_schema).limit(0)

    def _draft(self, df: DataFrame, scope: OverwriteScope) -> Journal:
        """Stage `df` next to the table and return the uncommitted journal."""
        with self._journal(scope) as journal:
            self._write(df.selectExpr(*self.columns), journal.new.location)
        return journal

    @contextlib.contextmanager
    def _journal(self, scope: OverwriteScope) -> Iterator[Journal]:
        """Yield a new journal, and delete it if the block raises."""
        self.recover()
        journal = Journal.begin(self._folder, scope)
        try:
            yield journal
        except Exception:
            journal.folder.remove()
            raise

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.partitioning is None:
            self._writer(df, self.sort_by).parquet(folder)
            return
        # Rebalance to colocate each partition's rows; AQE splits the large partitions.
        column = self.partitioning.column
        df = df.withColumn(column, F.expr(self.partitioning.sql)).hint(
            "rebalance", column
        )
        with with_setting(df.sparkSession, *_MIN_PARTITION_SIZE_CONF):
            self._writer(df, (column, *self.sort_by)).partitionBy(column).parquet(
                folder
            )

    def _writer(self, df: DataFrame, sort_columns: tuple[str, ...]) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        return sorted_df.write.options(**_WRITE_OPTIONS)


class ClusteredTable(Table):
    """A partitioned table written without a shuffle, for input with few partitions per task."""

    @classmethod
    def of(cls, table: Table) -> "ClusteredTable":
        return cls(
            table.spark, table.path, table.schema, table.partitioning, table.sort_by
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        column = self.partitioning.column
        df = df.withColumn(column, F.expr(self.partitioning.sql))
        self._writer(df, (column, *self.sort_by)).partitionBy(column).parquet(folder)


def _list_partitions(folder: SparkPath) -> list[int]:
    return sorted(
        int(name.partition("=")[2]) for name in folder.children() if "=" in name
    )
