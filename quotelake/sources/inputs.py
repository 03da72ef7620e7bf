"""Readers for the input tables used by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.errors import MissingTableError
from quotelake.schema import (
    ACTION_SCHEMA,
    FILE_SCHEMA,
    QUOTE_SCHEMA,
    REQUEST_SCHEMA,
    SEARCH_SCHEMA,
    UPDATE_SCHEMA,
)
from quotelake.sources.inbox import FileTable, Folder, Inbox
from quotelake.sources.paths import SparkPath, escape_glob
from quotelake.sources.table import Table

# Cap the micro-batch size when processing a backlog, so a restart reprocesses little data.
BYTES_PER_MICRO_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class Inputs:
    """An input folder where each table is a Parquet file or directory named ``<name>.parquet``.

    Delivered files may instead be stored in the ``raw_archives`` and ``raw_texts`` subfolders.
    """

    spark: SparkSession
    folder: str

    def has_quotes(self) -> bool:
        return self._table("quotes", QUOTE_SCHEMA).exists()

    def quotes(self) -> DataFrame:
        """Read the stored quote history."""
        return self._table("quotes", QUOTE_SCHEMA).read()

    def updates(self) -> DataFrame:
        """Read new, late and corrected quotes, as received."""
        return self._table("quote_updates", UPDATE_SCHEMA).read()

    def requests(self) -> DataFrame:
        """Read the quote request log."""
        return self._table("quote_requests", REQUEST_SCHEMA).read()

    def searches(self) -> DataFrame:
        """Read the asset search log."""
        return self._table("asset_searches", SEARCH_SCHEMA).read()

    def has_notices(self) -> bool:
        return self._table("corporate_actions", ACTION_SCHEMA).exists()

    def notices(self) -> DataFrame:
        """Read the issuers' corporate action notices (splits and cash distributions)."""
        return self._table("corporate_actions", ACTION_SCHEMA).read()

    def archives(self) -> Inbox:
        """Return the inbox of delivered ZIP archives."""
        return self._inbox("raw_archives")

    def texts(self) -> Inbox:
        """Return the inbox of delivered loose text files."""
        return self._inbox("raw_texts")

    def update_stream(self) -> DataFrame:
        return self._stream(self._table("quote_updates", UPDATE_SCHEMA))

    def archive_stream(self) -> DataFrame:
        return self._stream(self._table("raw_archives", FILE_SCHEMA))

    def _inbox(self, name: str) -> Inbox:
        return self._loose_folder(name) or FileTable(
            self._table(name, FILE_SCHEMA).read()
        )

    def _loose_folder(self, name: str) -> Folder | None:
        path = f"{self.folder}/{name}"
        if (
            self._table(name, FILE_SCHEMA).exists()
            or not SparkPath(self.spark, path).exists()
        ):
            return None
        return Folder(self.spark, path)

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}.parquet", schema)

    def _stream(self, table: Table) -> DataFrame:
        if not table.exists():
            raise MissingTableError(table.name, table.path)
        # A file stream source requires a directory or a glob; this glob also matches a single file.
        pattern = escape_glob(table.path).removesuffix("parquet") + "{parquet}"
        # By default Spark skips files that are more than a week older than the latest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d").schema(
            table.schema
        )
        return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
            pattern
        )
