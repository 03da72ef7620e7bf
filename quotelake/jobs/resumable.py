"""Resumable batch ingestion of text files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.jobs.file_records import SourceFileRecords
from quotelake.lake import Lake
from quotelake.operators.ranking import with_row_number
from quotelake.operators.records import parse_records
from quotelake.sources.inbox import Inbox
from quotelake.sources.partitioning import BY_BATCH, Partitioning
from quotelake.workspace import stage

log = logging.getLogger(__name__)


class ResumableLoad:
    """Loads text files into the lake's quote table in batches, tracking loaded files in a ledger.

    A batch writes its records first and is committed only once its ledger entries are complete.
    If it is interrupted, the next run reloads its files and overwrites any partial output.
    """

    def __init__(self, lake: Lake, files_per_batch: int = 100_000):
        self.files_per_batch = files_per_batch
        self.quotes = SourceFileRecords(lake)
        self.ledger = lake.table(
            "loaded_files", "source_file string, load_run int", BY_BATCH
        )
        self.runs = lake.table(
            "load_runs", "pending_files bigint", Partitioning("load_run")
        )

    def run(self, inbox: Inbox) -> int:
        """Load files not yet in the ledger, in arrival order, and return the pending file count."""
        committed_batches = self._finished_batches()
        pending = (
            inbox.text_files()
            .withColumnRenamed("file_name", "source_file")
            .join(
                self.ledger.read_partitions(committed_batches),
                "source_file",
                "left_anti",
            )
        )
        pending_count = pending.count()
        load_run = len(self.runs.partitions()) + 1
        self.runs.put(
            load_run, self.runs.spark.sql(f"SELECT {pending_count}L AS pending_files")
        )
        for batch_id, files in enumerate(
            self._in_batches(pending, pending_count), len(committed_batches)
        ):
            self._load_batch(inbox, files, batch_id, load_run)
        return pending_count

    def records(self) -> DataFrame:
        """Return the records of all files in the ledger, with their ``source_file``."""
        return self.quotes.read().join(self._loaded_files(), "source_file", "left_semi")

    def report(self) -> DataFrame:
        """Return the load run, record count and total traded value for each loaded file."""
        totals = (
            self.quotes.read()
            .groupBy("source_file")
            .agg(
                F.count("*").alias("record_count"),
                F.sum("voltot").alias("total_voltot"),
            )
        )
        return (
            self._loaded_files()
            .join(totals, "source_file", "left")
            .fillna(0, ["record_count"])
        )

    def _loaded_files(self) -> DataFrame:
        return self.ledger.read_partitions(self._finished_batches()).drop("batch_id")

    def _finished_batches(self) -> list[int]:
        return [
            batch
            for batch in self.ledger.partitions()
            if self.ledger.is_complete(batch)
        ]

    def _in_batches(self, files: DataFrame, file_count: int) -> list[DataFrame]:
        if file_count <= self.files_per_batch:
            return [files] if file_count else []
        numbered_files = with_row_number(files, ["modified_at", "source_file"], "place")
        return [
            numbered_files.filter(
                F.col("place").between(start + 1, start + self.files_per_batch)
            )
            for start in range(0, file_count, self.files_per_batch)
        ]

    def _load_batch(
        self, inbox: Inbox, files: DataFrame, batch_id: int, load_run: int
    ) -> None:
        files = stage(files)
        modified_micros = F.unix_micros("modified_at")
        time_range = files.agg(F.min(modified_micros), F.max(modified_micros)).first()
        earliest, latest = (F.timestamp_micros(F.lit(micros)) for micros in time_range)
        # Filter on modification time to enable data skipping when the inbox is a file table.
        batch = inbox.arrived(F.col("modified_at").between(earliest, latest)).narrowed(
            lambda df: df.join(files, F.expr("file_name = source_file"), "left_semi")
        )
        lines, unreadable = batch.scan_texts()
        self.quotes.put(files, parse_records(lines))
        # Exclude unreadable files from the ledger so the next run retries them.
        loaded = files.join(unreadable, F.expr("file_name = source_file"), "left_anti")
        self.ledger.put(batch_id, loaded.withColumn("load_run", F.lit(load_run)))
        log.info("run %d finished batch %d", load_run, batch_id)
