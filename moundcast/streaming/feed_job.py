"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import scratch_scope


class FeedJob(ABC):
    """Applies a stream's micro-batches to a table under ``folder`` with exactly-once semantics.

    Each batch reads the table snapshots preceding its batch ID and writes with that ID as the version. A batch
    replayed after a restart therefore computes the same rows, and already committed writes are skipped.
    There is no watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. ``1 minute``), or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.foreachBatch(scratch_scope()(self.apply)).trigger(**trigger).start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class UpsertJob(FeedJob):
    """A job that upserts each batch into a ``KeyedTable``, reading only the partitions for the batch's keys."""

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]]
    period: ClassVar[str] = "season"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.key, self.period
        )

    def read(self) -> DataFrame:
        return self.table.read()
