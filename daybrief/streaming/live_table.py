"""Base class for tables updated from a stream with ``foreachBatch``."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class LiveTable(ABC):
    """A table stored at ``path`` that ingests numbered batches of events.

    Spark replays a batch from its checkpoint, with the same ID and rows, until the merge succeeds. Merges are
    idempotent, so every row is counted exactly once across restarts.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs must increase, but a batch may be replayed any number of times."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def follow(
        self, stream_df: DataFrame, trigger_interval: str = "5 minutes"
    ) -> StreamingQuery:
        """Start and return a streaming query that updates the table until it is stopped."""
        return self._writer(stream_df).trigger(processingTime=trigger_interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then return the table."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.merge).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
