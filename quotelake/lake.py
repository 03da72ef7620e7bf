"""Table definitions for a dataset stored under one root directory."""

from pyspark.sql import SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.operators.master import MASTER_ORDER
from quotelake.schema import MASTER_SCHEMA, QUOTE_SCHEMA, UPDATE_SCHEMA
from quotelake.sources.delivery import SKIPPED_SCHEMA
from quotelake.sources.partitioning import (
    BY_MONTH,
    QUOTE_PARTITIONINGS,
    Buckets,
    Partitioning,
)
from quotelake.sources.paths import SparkPath
from quotelake.sources.table import Table
from quotelake.workspace import make_unique_path

# Sorting within files lets ticker filters skip pages using Parquet statistics.
QUOTE_SORT_COLUMNS = ("codneg", "data_pregao")


class Lake:
    """Catalog of a dataset's tables. Creating an instance does not write to storage.

    Queries need four tables: `quotes`, `master`, `bulletin_codes` and `market_types`. Jobs write
    report and quarantine tables alongside them. Only one job may write to a lake at a time. If
    `root` is omitted, the lake uses a new path under the cluster's shared directory.

    Updates rewrite the affected partitions. If monthly partitions are too large to rewrite, pass
    `BY_DAY`; for a large number of instruments, increase `buckets`. Both settings apply only to
    new tables; existing tables keep their partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        partitioning: Partitioning = BY_MONTH,
        buckets: int = 8,
    ):
        self.spark = spark
        self.root = (root or make_unique_path(spark, "lake")).rstrip("/")
        self.partitioning = partitioning
        self.buckets = buckets
        self.quotes = self.quote_table("quotes", QUOTE_SCHEMA)
        # The same files, read with lineage columns: each row's source update or file, if known.
        self.traced_quotes = self.quote_table(
            "quotes", f"{UPDATE_SCHEMA}, source_file string"
        )
        self.master = self.keyed_table(
            "security_master", MASTER_SCHEMA, "codisi", MASTER_ORDER
        )
        self.bulletin_codes = self.table("bulletin_codes", BULLETIN_CODES.schema)
        self.market_types = self.table("market_types", MARKET_TYPES.schema)
        self.skipped_files = self.table("reports/skipped_files", SKIPPED_SCHEMA)

    def is_published(self) -> bool:
        """True once the last of the four query tables has been written."""
        return self.market_types.exists()

    def table(
        self,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning, sort_by)

    def quote_table(self, name: str, schema: str) -> Table:
        """Return a table partitioned by date and sorted by ticker and date within each file."""
        column = self._stored_partition_column(name)
        matching_partitionings = (p for p in QUOTE_PARTITIONINGS if p.column == column)
        return self.table(
            name,
            schema,
            next(matching_partitionings, self.partitioning),
            QUOTE_SORT_COLUMNS,
        )

    def keyed_table(
        self, name: str, schema: str, key: str, sort_by: tuple[str, ...]
    ) -> Table:
        """Return a table hash-bucketed by column `key`, for data with a few rows per instrument."""
        existing_buckets = Buckets.named(self._stored_partition_column(name), key)
        return self.table(
            name, schema, existing_buckets or Buckets.of(key, self.buckets), sort_by
        )

    def _stored_partition_column(self, name: str) -> str:
        partition = SparkPath(self.spark, f"{self.root}/{name}").first_match("*=*")
        return (partition or "").partition("=")[0]
