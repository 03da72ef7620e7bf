"""Table partitioning schemes."""

import re
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by an existing integer column."""

    column: str

    @property
    def sql(self) -> str:
        """The SQL expression for a row's partition value."""
        return self.column


@dataclass(frozen=True)
class DatePartitioning(Partitioning):
    """Partitioning by yyyyMM, or yyyyMMdd if `daily`. Rows with a null date go to partition 0."""

    date_sql: str
    daily: bool = False

    @property
    def sql(self) -> str:
        month_sql = f"(year({self.date_sql}) * 100 + month({self.date_sql}))"
        partition_sql = (
            f"{month_sql} * 100 + day({self.date_sql})" if self.daily else month_sql
        )
        return f"coalesce({partition_sql}, 0)"

    def of(self, day: date) -> int:
        """Return the partition value for a date."""
        year_month = day.year * 100 + day.month
        return year_month * 100 + day.day if self.daily else year_month


@dataclass(frozen=True)
class Buckets(Partitioning):
    """Hash partitioning on `key`. The column name encodes the bucket count for later writers."""

    key: str
    count: int

    @classmethod
    def of(cls, key: str, num_buckets: int) -> "Buckets":
        return cls(f"bucket_of_{num_buckets}", key, num_buckets)

    @classmethod
    def named(cls, column: str, key: str) -> "Buckets | None":
        match = re.fullmatch(r"bucket_of_(\d+)", column)
        return match and cls.of(key, int(match[1]))

    @property
    def sql(self) -> str:
        return f"int(pmod(xxhash64({self.key}), {self.count}))"


BY_BATCH = Partitioning("batch_id")
BY_MONTH = DatePartitioning("session_month", "data_pregao")
BY_DAY = DatePartitioning("session_day", "data_pregao", daily=True)
QUOTE_PARTITIONINGS = (BY_MONTH, BY_DAY)
