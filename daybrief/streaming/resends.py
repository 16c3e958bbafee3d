"""Message deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.operators.quality import LOADED, load_status
from daybrief.storage.batches import PartitionedLedger, Ledger
from daybrief.streaming.live_table import LiveTable

MESSAGE_SCHEMA = "user_id bigint, receiver_id bigint, event_time timestamp_ntz"


class DeduplicatedMessages(LiveTable):
    """One row per sender, receiver and event time. Rows missing a sender or event time go to ``quarantine``.

    A duplicate has the same event date as its original, so a batch is deduplicated only against its own date
    partitions. The table itself serves as the deduplication state, so no separate state accumulates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.messages = PartitionedLedger(
            spark, f"{path}/messages", f"{MESSAGE_SCHEMA}, event_date date"
        )
        self.quarantine = Ledger(
            spark,
            f"{path}/quarantine",
            f"{MESSAGE_SCHEMA}, loaded_at timestamp_ntz, reason string",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("reason", load_status())
        is_valid = F.col("reason") == LOADED
        self.quarantine.add(flagged_df.filter(~is_valid), batch_id)
        valid_df = flagged_df.filter(is_valid).select(
            "user_id", "receiver_id", "event_time", "event_date"
        )
        dates = [
            row.event_date for row in valid_df.select("event_date").distinct().collect()
        ]
        existing_df = self.messages.read(dates, before=batch_id).select(
            *valid_df.columns
        )
        self.messages.add(valid_df.distinct().subtract(existing_df), batch_id)

    def read(self) -> DataFrame:
        return self.messages.read().drop("event_date", "batch")
