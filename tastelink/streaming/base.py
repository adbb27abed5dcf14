"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastelink.scratch import materialize, scratch_scope
from tastelink.sources.tables import repartition_small_scan


class StreamJob(ABC):
    """Applies micro-batches to tables in `folder`, which also holds the stream's checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables that have
    already committed that ID skip the write, so no row is lost or applied twice.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan and use Spark's state store."""
        return stream

    def receive(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch and move it out of the stream's private session.

        That session may have adaptive query execution disabled, which the joins need to handle skew.
        """
        return repartition_small_scan(materialize(batch_df, self.spark))

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if unset, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoints/{self.name}")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(self.receive(batch_df), batch_id)
