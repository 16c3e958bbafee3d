"""Hourly KPI tables in which each batch recomputes only the hours it affects."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.counts import (
    count_likes,
    count_messages,
    count_views,
    sum_columns,
)
from daybrief.functions.ratios import ctr
from daybrief.functions.time import interval_literal, event_hour
from daybrief.operators.activity import FEED, MESSENGER
from daybrief.operators.kpis import (
    count_user_actions,
    compute_feed_kpis,
    compute_messenger_kpis,
    aggregate_by_sender,
)
from daybrief.storage.batches import PartitionedLedger, Ledger, SnapshotTable
from daybrief.streaming.live_table import LiveTable

# Messenger metrics for an hour are final this long after the hour starts.
FINAL_AFTER_HOURS = 2


class HourlyTable(LiveTable):
    """One row per hour, backed by per-batch partial aggregates by hour and user that keep distinct counts exact.

    The partial aggregates are partitioned by date and sorted by ``hour_number``, so a late-arriving row requires
    reading only its own hour.
    """

    columns: str
    part_columns: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        hour_field = "event_hour timestamp_ntz"
        self.hours = SnapshotTable(
            spark, f"{path}/hours", f"{hour_field}, {self.columns}, stated_by bigint"
        )
        partials_schema = (
            f"{hour_field}, {self.part_columns}, hour_number int, event_date date"
        )
        self.parts = PartitionedLedger(
            spark, f"{path}/parts", partials_schema, order=("hour_number",)
        )

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce a batch of events to hourly partial aggregates with ``part_columns``."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from several batches into the equivalent of a single batch."""

    @abstractmethod
    def summarize(self, partials_df: DataFrame) -> DataFrame:
        """Compute the final ``columns`` per hour from the merged partial aggregates of all batches."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.hours.awaits(batch_id):
            return
        dates = self.parts.add(_add_time_keys(self.reduce(batch_df)), batch_id)
        self.parts.compact(dates, batch_id, lambda df: _add_time_keys(self.combine(df)))
        partials_df = self.parts.read(dates)
        if self.hours.last_batch() is not None:
            affected_hours = (
                partials_df.filter(F.col("batch") == batch_id)
                .select("hour_number")
                .distinct()
                .collect()
            )
            partials_df = partials_df.filter(
                F.col("hour_number").isin([hour for (hour,) in affected_hours])
            )
        updates_df = self.summarize(self.combine(partials_df))
        self.hours.upsert(
            updates_df.withColumn("stated_by", F.lit(batch_id)), "event_hour", batch_id
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("stated_by")


class FeedHours(HourlyTable):
    """The six feed KPIs per hour, counting every row regardless of how late it arrives."""

    columns = "feed_users bigint, likes bigint, views bigint, ctr double, likes_per_user double, views_per_user double"
    part_columns = "user_id bigint, likes bigint, views bigint"

    def reduce(self, df: DataFrame) -> DataFrame:
        return count_user_actions(df, event_hour())

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("event_hour", "user_id").agg(
            *sum_columns("likes", "views")
        )

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        return compute_feed_kpis(partials_df, "event_hour")

    def last_merge(self) -> DataFrame:
        """Return the table with each hour's ``merge_result`` and ``users_before`` for the latest batch."""
        batch_id = self.hours.last_batch()
        prev_df = self.hours.read(before=batch_id).select(
            "event_hour", F.col("feed_users").alias("users_before")
        )
        is_new = F.col("users_before").isNull()
        is_updated = F.col("stated_by") == batch_id
        result = (
            F.when(is_new, "inserted").when(is_updated, "updated").otherwise("kept")
        )
        return (
            self.hours.read()
            .join(prev_df, "event_hour", "left")
            .withColumn("merge_result", result)
            .drop("stated_by")
        )


class MessengerHours(HourlyTable):
    """The five messenger KPIs per hour, computed from the rows loaded before the hour became final.

    Lateness is determined by each row's ``loaded_at``, so it does not depend on processing order.
    Late rows are counted per hour and stored in ``late_rows``.
    """

    columns = (
        "senders bigint, messages bigint, contact_pairs bigint, "
        "messages_per_sender double, contacts_per_sender double, late_rows bigint"
    )
    part_columns = (
        "user_id bigint, receiver_id bigint, messages bigint, late_rows bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        message_schema = "user_id bigint, receiver_id bigint, event_time timestamp_ntz, loaded_at timestamp_ntz"
        self.late_rows = Ledger(spark, f"{path}/late_rows", message_schema)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.hours.awaits(batch_id):
            self.late_rows.add(
                batch_df.select("*", event_hour()).filter(_is_late()), batch_id
            )
            super().merge(batch_df, batch_id)

    def reduce(self, df: DataFrame) -> DataFrame:
        # Null out the IDs of late rows so they contribute only to the late row count.
        id_cols = (
            F.when(~_is_late(), F.col(name)).alias(name)
            for name in ("user_id", "receiver_id")
        )
        flagged_df = df.select("*", event_hour()).select(
            "event_hour", *id_cols, _is_late().alias("is_late")
        )
        by_pair = flagged_df.groupBy("event_hour", "user_id", "receiver_id")
        return by_pair.agg(count_messages(), F.count_if("is_late").alias("late_rows"))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("event_hour", "user_id", "receiver_id").agg(
            *sum_columns("messages", "late_rows")
        )

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        late_df = partials_df.groupBy("event_hour").agg(*sum_columns("late_rows"))
        return compute_messenger_kpis(
            aggregate_by_sender(partials_df, "event_hour"), "event_hour"
        ).join(late_df, "event_hour")


class SummaryHours(HourlyTable):
    """Hourly feed and messenger metrics, including users active in both, from events with a ``section`` column.

    The two streams are unioned rather than joined, so neither blocks the other. An hour is returned only once both
    logs have a row for it.
    """

    columns = (
        "feed_users bigint, senders bigint, both_users bigint, likes bigint, views bigint, messages bigint, "
        "ctr double, in_both_logs boolean"
    )
    part_columns = "user_id bigint, in_feed boolean, in_messenger boolean, likes bigint, views bigint, messages bigint"

    def reduce(self, df: DataFrame) -> DataFrame:
        flags = (
            F.bool_or(F.col("section") == section).alias(f"in_{section}")
            for section in (FEED, MESSENGER)
        )
        return df.groupBy(event_hour(), "user_id").agg(
            *flags, count_likes(), count_views(), count_messages()
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        flags = (F.bool_or(flag).alias(flag) for flag in ("in_feed", "in_messenger"))
        return partials_df.groupBy("event_hour", "user_id").agg(
            *flags, *sum_columns("likes", "views", "messages")
        )

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        in_feed = F.col("in_feed")
        in_messenger = F.col("in_messenger")
        user_id = F.col("user_id")
        hourly_df = partials_df.groupBy("event_hour").agg(
            F.count(F.when(in_feed, user_id)).alias("feed_users"),
            F.count(F.when(in_messenger, user_id)).alias("senders"),
            F.count(F.when(in_feed & in_messenger, user_id)).alias("both_users"),
            (F.bool_or(in_feed) & F.bool_or(in_messenger)).alias("in_both_logs"),
            *sum_columns("likes", "views", "messages"),
        )
        return hourly_df.select("*", ctr())

    def read(self) -> DataFrame:
        return super().read().filter("in_both_logs").drop("in_both_logs")


def _add_time_keys(df: DataFrame) -> DataFrame:
    day = F.col("event_hour").cast("date")
    return df.withColumns(
        {"event_date": day, "hour_number": F.unix_date(day) * 24 + F.hour("event_hour")}
    )


def _is_late() -> Column:
    return F.col("loaded_at") >= F.col("event_hour") + interval_literal(
        hours=FINAL_AFTER_HOURS
    )
