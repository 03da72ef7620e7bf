"""Sources of delivered files: a folder, or a table with one row per file."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import NoInputError
from quotelake.sources import file_tasks
from quotelake.sources.blocks import (
    BLOCK_SCHEMA,
    explode_block_lines,
    split_files_into_blocks,
    repartition_blocks,
)
from quotelake.sources.file_tasks import Opener, TaskFolder, run_file_tasks
from quotelake.sources.paths import SparkPath
from quotelake.workspace import checkpoint, stage

_SPLIT_SCHEMA = (
    "file_name string, start bigint, end bigint, line_count bigint, error_text string"
)


def has_extension(column: str, extension: str) -> Column:
    """Return a case-insensitive predicate for whether `column` ends with the extension."""
    return F.col(column).rlike(rf"(?i)\.{extension}\z")


class TextScan(NamedTuple):
    """The lines of readable text files, and ``file_name, error_text`` for unreadable ones."""

    lines: DataFrame
    unreadable: DataFrame


class Archives(NamedTuple):
    """One row with a ``file_name`` per archive, and the function tasks use to open each archive.

    Spark underestimates the size of rows that only hold a name, so `tasks` sets a partition count.
    """

    rows: DataFrame
    open: Opener
    tasks: int | None = None

    def spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks) if self.tasks else df


class Inbox(ABC):
    """A flat set of delivered files with unique names."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``file_name, modified_at`` for every file, without reading any content."""

    @abstractmethod
    def archives(self) -> Archives:
        """Return the .zip files."""

    @abstractmethod
    def scan_texts(self) -> TextScan:
        """Read the .txt files as ``source_file, line_no, is_last, line`` rows."""

    @abstractmethod
    def narrowed(self, file_filter: Callable[[DataFrame], DataFrame]) -> "Inbox":
        """Return an inbox filtered by `file_filter`, which may use the columns of `listing`."""

    def arrived(self, condition: Column) -> "Inbox":
        """Filter files by a condition on ``modified_at``. Excluded files are not read."""
        return self.narrowed(lambda df: df.filter(condition))

    def text_files(self) -> DataFrame:
        """Return the listing filtered to .txt files."""
        return self.listing().filter(has_extension("file_name", "txt"))


@dataclass(frozen=True)
class FileTable(Inbox):
    """An inbox backed by a DataFrame of ``file_name, modified_at, file_bytes`` rows."""

    files: DataFrame

    def listing(self) -> DataFrame:
        return self.files.select("file_name", "modified_at")

    def archives(self) -> Archives:
        df = self.files.filter(has_extension("file_name", "zip")).select(
            "file_name", "file_bytes"
        )
        return Archives(df, file_tasks.open_bytes)

    def scan_texts(self) -> TextScan:
        texts_df = self.files.filter(has_extension("file_name", "txt"))
        empty_df = texts_df.selectExpr("file_name", "string(NULL) AS error_text").limit(
            0
        )
        return TextScan(
            explode_block_lines(repartition_blocks(split_files_into_blocks(texts_df))),
            unreadable=empty_df,
        )

    def narrowed(self, file_filter: Callable[[DataFrame], DataFrame]) -> Inbox:
        return FileTable(file_filter(self.files))


@dataclass(frozen=True, eq=False)
class Folder(Inbox):
    """An inbox of all top-level files in a folder, regardless of name or size.

    Tasks open the files directly, on any file system that Arrow supports. Text files are read in
    splits of `split_bytes`, which is also the approximate input size per task.
    """

    spark: SparkSession
    path: str
    split_bytes: int = 128 * 1024**2
    choices: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def __post_init__(self) -> None:
        if not SparkPath(self.spark, self.path).exists():
            raise NoInputError(f"the folder {self.path} does not exist")

    def listing(self) -> DataFrame:
        return self._files().drop("size")

    def archives(self) -> Archives:
        files_df, num_tasks = self._snapshot("zip")
        return Archives(files_df, self._for_tasks.open_archive, num_tasks)

    def scan_texts(self) -> TextScan:
        """Read in two passes, first counting lines per split to avoid shuffling the lines."""
        files_df, num_tasks = self._snapshot("txt")
        splits_df = (
            files_df.filter("size > 0")
            .selectExpr(
                "*", f"explode(sequence(0L, size - 1, {self.split_bytes}L)) AS start"
            )
            .withColumn("end", F.least(F.col("start") + self.split_bytes, "size"))
            .repartition(num_tasks)
        )
        measured_df = checkpoint(
            self._run(splits_df, file_tasks.measure_split, _SPLIT_SCHEMA)
        )
        per_file = "PARTITION BY file_name"
        readable_df = measured_df.filter("end > start").selectExpr(
            "*",
            f"sum(line_count) OVER ({per_file} ORDER BY start) - line_count + 1 AS first_line_no",
            f"end = max(end) OVER ({per_file}) AS ends_file",
            f"count(error_text) OVER ({per_file}) AS faults",
        )
        readable_df = readable_df.filter("faults = 0").repartition(num_tasks)
        errors_df = measured_df.groupBy("file_name").agg(
            F.min("error_text").alias("error_text")
        )
        blocks_df = self._run(readable_df, file_tasks.read_split, BLOCK_SCHEMA)
        return TextScan(explode_block_lines(blocks_df), errors_df.dropna())

    def narrowed(self, file_filter: Callable[[DataFrame], DataFrame]) -> Inbox:
        return replace(self, choices=(*self.choices, file_filter))

    @property
    def _for_tasks(self) -> TaskFolder:
        return TaskFolder(*SparkPath(self.spark, self.path).for_tasks())

    def _run(self, df: DataFrame, task: Callable, schema: str) -> DataFrame:
        return run_file_tasks(df, partial(task, folder=self._for_tasks), schema)

    def _files(self) -> DataFrame:
        schema = "file_name string, modified_at timestamp, size bigint"
        files_df = self._run(
            self.spark.range(1, numPartitions=1), file_tasks.list_files, schema
        )
        for file_filter in self.choices:
            files_df = file_filter(files_df)
        return files_df

    def _snapshot(self, extension: str) -> tuple[DataFrame, int]:
        """Return a snapshot of the listing for an extension and the number of read tasks to use."""
        files_df = stage(self._files().filter(has_extension("file_name", extension)))
        size = files_df.agg(F.sum("size")).first()[0] or 0
        return files_df, max(
            self.spark.sparkContext.defaultParallelism, size // self.split_bytes
        )
