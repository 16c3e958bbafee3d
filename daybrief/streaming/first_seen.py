"""Each user's first and last active date, updated incrementally so cohorts do not need a full history scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.operators.activity import filter_valid_events
from daybrief.storage.batches import SnapshotTable
from daybrief.streaming.live_table import LiveTable

SCHEMA = "section string, user_id bigint, first_date date, last_date date, events bigint, first_batch int, backdated boolean"


class FirstSeen(LiveTable):
    """One row per section and user, built from events with a ``section`` column.

    ``backdated`` flags users whose first date was moved earlier by a row that arrived after their first batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.users = SnapshotTable(spark, f"{path}/users", SCHEMA)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.users.awaits(batch_id):
            return
        keys = ["section", "user_id"]
        day = F.col("event_date")
        by_user = filter_valid_events(batch_df).groupBy(*keys)
        incoming_df = by_user.agg(
            F.min(day).alias("earliest"),
            F.max(day).alias("latest"),
            F.count("*").alias("added"),
        )
        merged_df = (
            self.read()
            .join(incoming_df, keys, "full")
            .select(
                *keys,
                F.least("first_date", "earliest").alias("first_date"),
                F.greatest("last_date", "latest").alias("last_date"),
                (F.zeroifnull("events") + F.zeroifnull("added")).alias("events"),
                F.coalesce("first_batch", F.lit(batch_id)).alias("first_batch"),
                (F.col("backdated") | (F.col("earliest") < F.col("first_date")))
                .eqNullSafe(True)
                .alias("backdated"),
            )
        )
        self.users.write(merged_df, batch_id)

    def read(self) -> DataFrame:
        return self.users.read()
