"""Base class for the streaming jobs.

No job uses a watermark, since a correction can apply to any trading session and must never be
dropped. State bounded by the number of instruments is kept in Spark's state store. State that grows
with the feed is kept in partitioned tables, and a micro-batch reads and rewrites only the affected
sessions, days or buckets. After each micro-batch, the output is up to date for any Parquet reader.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotelake.lake import Lake
from quotelake.sources.table import Table


class StreamJob(ABC):
    """Incrementally updates the `output` table, resuming from its checkpoint on restart.

    Attributes:
        name: The job's checkpoint directory name, under ``checkpoints`` in the lake.
        output_mode: Spark's output mode for the result of `transform`.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, lake: Lake, output: Table):
        self.lake = lake
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark may replay the last one on restart."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. '1 minute'), or process the backlog and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.lake.root}/checkpoints/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current output, which is empty before the first micro-batch."""
        return self.output.read_or_empty().selectExpr(*self.output.columns)
