"""Incremental ingestion of archives into the quote table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.jobs.file_records import SourceFileRecords
from quotelake.lake import Lake
from quotelake.operators.records import parse_records
from quotelake.sources.archives import MEMBER_SCHEMA, member_lines, winning_members
from quotelake.sources.delivery import validate_archive_members, skipped_members
from quotelake.sources.inbox import FileTable, Folder, Inbox
from quotelake.sources.partitioning import BY_BATCH
from quotelake.streaming.base import StreamJob
from quotelake.workspace import checkpoint


class ArchiveIngest(StreamJob):
    """Loads a stream of ``file_name, file_bytes`` into the lake's quote table.

    A manifest tracks every archive member seen. When a new member supersedes one with the same file
    name, only partitions containing the old version's rows are rewritten. The result matches a
    single batch load of all archives, regardless of arrival order.
    """

    name = "archive_ingest"

    def __init__(self, lake: Lake):
        self.records = SourceFileRecords(lake)
        super().__init__(lake, self.records.table)
        self.manifest = lake.table("state/archive_members", MEMBER_SCHEMA, BY_BATCH)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load(FileTable(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.records.read()

    def skipped(self) -> DataFrame:
        """Return the unreadable archives and corrupt members skipped so far."""
        return skipped_members(self.manifest.read_or_empty())

    def _load(self, inbox: Inbox, batch_id: int) -> None:
        archives = inbox.archives()
        members = validate_archive_members(archives).withColumn(
            "batch_id", F.lit(batch_id)
        )
        if members.isEmpty():
            return
        self.manifest.put(batch_id, members)
        previous = self.manifest.read_partitions(range(batch_id))
        conflicts = previous.join(
            members.select("text_name").distinct(), "text_name", "left_semi"
        )
        selected_members = winning_members(conflicts.unionByName(members), ["batch_id"])
        selected_members = checkpoint(
            selected_members.filter(F.col("batch_id") == batch_id)
        )
        source_files = selected_members.selectExpr("text_name AS source_file")
        self.records.put(
            source_files, parse_records(member_lines(archives, selected_members))
        )


class FolderIngest(ArchiveIngest):
    """Like `ArchiveIngest`, but polls a directory: ``job.start(job.ticks(), "1 minute")``.

    Each trigger loads every archive missing from the manifest, regardless of name, age or size, so
    an archive should only be given its final name once it is fully written.
    """

    name = "folder_ingest"

    def __init__(self, lake: Lake, folder: Folder):
        super().__init__(lake)
        self.folder = folder

    def ticks(self) -> DataFrame:
        """Return the rate stream that drives polling, with one row per micro-batch."""
        return self.lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        seen = self.manifest.read_partitions(range(batch_id)).selectExpr(
            "archive_name file_name"
        )
        self._load(
            self.folder.narrowed(lambda f: f.join(seen, "file_name", "left_anti")),
            batch_id,
        )
