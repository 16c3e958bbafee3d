"""Incremental sessionization of feed events, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.counts import count_likes, count_views, sum_columns
from daybrief.functions.time import interval_literal
from daybrief.operators.sessions import (
    GAP_MINUTES,
    merge_partial_sessions,
    build_partial_sessions,
)
from daybrief.storage.batches import PartitionedLedger
from daybrief.storage.workspace import cached, materialize
from daybrief.streaming.live_table import LiveTable

COLUMNS = ("user_id", "session_start", "session_end", "events", "views", "likes")
SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "events bigint, views bigint, likes bigint, sign int, ending string"
)

# Partition value for the rare sessions that cross midnight two or more times.
_LONG = "long"


class FeedSessions(LiveTable):
    """One row per session, including open sessions.

    Sessions are partitioned by end date, with a separate partition for very long ones, so an event can affect only
    that partition and the four dates around it. When a session is extended or merged, its row is retracted by a copy
    with ``sign`` -1 and the updated row is appended. Each batch therefore writes only its changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.entries = PartitionedLedger(
            spark, f"{path}/sessions", SCHEMA, "ending", ("sign",)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = f"if(datediff(date(session_end), date(session_start)) > 1, '{_LONG}', string(date(session_end)))"
        with cached(
            build_partial_sessions(batch_df, count_views(), count_likes())
        ) as partials_df:
            old_df = self._sessions_in_reach(partials_df, batch_id)
            new_df = merge_partial_sessions(old_df.unionByName(partials_df)).select(
                *COLUMNS
            )
            changes_df = _net_changes(
                old_df.withColumn("sign", F.lit(-1)).unionByName(
                    new_df.withColumn("sign", F.lit(1))
                )
            )
            affected_partitions = self.entries.add(
                changes_df.withColumn("ending", F.expr(partition_expr)), batch_id
            )
        self.entries.compact(
            affected_partitions, batch_id, lambda df: _net_changes(df, "ending")
        )

    def read(self) -> DataFrame:
        # Sessions only gain events, so a retracted row never reappears.
        # A small set of retractions can be broadcast, which avoids shuffling the other rows.
        entries_df = self.entries.read()
        join_keys = ["user_id", "session_start", "events"]
        retractions_df = materialize(entries_df.filter("sign < 0").select(*join_keys))
        return (
            entries_df.filter("sign > 0")
            .join(retractions_df, join_keys, "anti")
            .select(*COLUMNS)
        )

    def _sessions_in_reach(self, partials_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that new events from the same user could extend."""
        dates_df = partials_df.selectExpr("date(session_start) AS day").distinct()
        dates_df = dates_df.selectExpr(
            "explode(transform(sequence(-1, 2), days -> string(date_add(day, days))))"
        )
        partitions = [
            _LONG,
            *(end_date for (end_date,) in dates_df.distinct().collect()),
        ]
        cutoff = (F.min("session_start") - interval_literal(minutes=GAP_MINUTES)).alias(
            "reach"
        )
        df = self.entries.read(partitions, before=batch_id).join(
            partials_df.groupBy("user_id").agg(cutoff), "user_id"
        )
        return _net_changes(df.filter(F.col("session_end") >= F.col("reach"))).drop(
            "sign"
        )


def _net_changes(entries_df: DataFrame, *keys: str) -> DataFrame:
    return (
        entries_df.groupBy(*COLUMNS, *keys)
        .agg(*sum_columns("sign"))
        .filter(F.col("sign") != 0)
    )
