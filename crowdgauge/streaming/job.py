"""Base class for streaming jobs: output directory, checkpointing and exactly-once batch commits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as a new version of a table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writers = self._writers(stream)
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        writer = self._changes(stream).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return [writer.foreachBatch(self._apply_once)]

    def _changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `_commit`."""
        return stream

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        num_committed = self._committed_batches()
        if batch_id == num_committed:
            self._commit(batch)
        elif batch_id == num_committed - 1:
            # Spark stopped after the table commit but before checkpointing it. The batch must
            # still be recomputed to update Spark's state store.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow the {num_committed} batches stored in {self.path}"
            )

    @abstractmethod
    def _committed_batches(self) -> int:
        """Return the number of batches committed to the table."""

    @abstractmethod
    def _commit(self, batch: DataFrame) -> None:
        """Apply the next batch. Implementations must advance the table version as the last step."""
