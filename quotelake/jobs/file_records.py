"""Idempotent quote loading by source file: reloading a file does not duplicate its records."""

from pyspark.sql import DataFrame

from quotelake.lake import Lake
from quotelake.schema import QUOTE_COLUMNS
from quotelake.workspace import scratch


class SourceFileRecords:
    """Reads and replaces the rows of a lake's quote table that have a ``source_file``.

    An index records each file's partitions before its rows are committed to the table, so replacing
    a file scans only those partitions, even after an interrupted run.
    """

    def __init__(self, lake: Lake):
        self.table = lake.traced_quotes
        self.index = lake.table("state/file_partitions", "source_file string, part int")

    def read(self) -> DataFrame:
        records = self.table.read_or_empty().filter("source_file IS NOT NULL")
        return records.select("source_file", *QUOTE_COLUMNS)

    def put(self, files: DataFrame, records: DataFrame) -> None:
        """Replace all rows whose ``source_file`` is in `files` with `records`."""
        self._withdraw(files.select("source_file"))
        null_update_columns = (
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS received_at",
        )
        with self.table.appending(
            records.selectExpr("*", *null_update_columns)
        ) as staged:
            partition_expr = f"{self.table.partitioning.column} AS part"
            self.index.append(
                staged.selectExpr("source_file", partition_expr).distinct()
            )

    def _withdraw(self, files: DataFrame) -> None:
        self.index.recover()
        index_entries = self.index.read_or_empty().join(
            files, "source_file", "left_semi"
        )
        if partitions := [
            row.part for row in index_entries.select("part").distinct().collect()
        ]:
            with scratch(self.table.spark) as materialize:
                file_names = materialize(index_entries.select("source_file").distinct())
                self.table.rewrite(
                    lambda df: df.join(file_names, "source_file", "left_anti"),
                    partitions,
                )
