"""Base class for streaming jobs, which store their tables and checkpoint in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farflung.plans.checkpoints import short_lived_checkpoints
from farflung.sources.stored import AppendOnlyTable, DayPartitionedTable, VersionedTable


class StreamJob(ABC):
    """A job that merges each micro-batch of a stream into tables under ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID. Jobs derive that batch's
    version of each table from earlier versions only, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in ``folder`` if there is one."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._run_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_checkpoints(self.spark):
            self.absorb(batch_df, batch_id)

    def _stored(
        self, name: str, schema: str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _appended(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def _daily(self, name: str, schema: str) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.folder}/{name}", schema)
