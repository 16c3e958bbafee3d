"""User activity transformations shared by audience and cohort analysis.

Events are always aggregated to user-days first. This allows partial aggregation before the shuffle and limits
skew: each user has at most one row per day, regardless of their event count.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.time import timestamp_literal

FEED = "feed"
MESSENGER = "messenger"
APP = "app"
SECTIONS = (FEED, MESSENGER)
AUDIENCES = (FEED, MESSENGER, APP)


def union_sections(feed: DataFrame, messenger: DataFrame) -> DataFrame:
    """Union both tables by name, tagging each row with its ``section``. Missing columns are filled with nulls."""
    return feed.select(F.lit(FEED).alias("section"), "*").unionByName(
        messenger.select(F.lit(MESSENGER).alias("section"), "*"),
        allowMissingColumns=True,
    )


def replicate_per_section(df: DataFrame, sections: tuple[str, ...]) -> DataFrame:
    """Replicate each row once per section."""
    return df.withColumn("section", F.explode(F.lit(list(sections))))


def filter_valid_events(events: DataFrame, until: date | None = None) -> DataFrame:
    """Keep events with a non-null user and event date, optionally up to and including ``until``."""
    day = F.col("event_date")
    return events.filter(
        F.col("user_id").isNotNull()
        & (day.isNotNull() if until is None else day <= until)
    )


def filter_by_load_time(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep events with ``loaded_at`` in ``[start, end)``. Pass ``None`` to leave either side unbounded."""
    if start:
        events = events.filter(F.col("loaded_at") >= timestamp_literal(start))
    return events.filter(F.col("loaded_at") < timestamp_literal(end)) if end else events


def active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active date."""
    return filter_valid_events(events).select("user_id", "event_date").distinct()


def first_seen(events: DataFrame) -> DataFrame:
    """Return each user's earliest event date as ``cohort_date``."""
    return (
        filter_valid_events(events)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("cohort_date"))
    )


def with_cohort(user_days: DataFrame) -> DataFrame:
    """Add ``cohort_date`` (the user's first active date) and ``period`` (days since that date)."""
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    return user_days.withColumn("cohort_date", first_day).withColumn(
        "period", F.datediff("event_date", "cohort_date")
    )


def cohort_user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active date with its cohort, period and event count."""
    user_days = (
        filter_valid_events(events)
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("events"))
    )
    return with_cohort(user_days).select(
        "user_id",
        F.col("event_date").alias("activity_date"),
        "cohort_date",
        "period",
        "events",
    )


def compute_section_flags(events: DataFrame, period_col: str) -> DataFrame:
    """Return the ``in_feed`` and ``in_messenger`` activity flags per user and ``period_col``."""
    section = F.col("section")
    return (
        filter_valid_events(events)
        .groupBy("user_id", period_col)
        .agg(
            F.bool_or(section == FEED).alias("in_feed"),
            F.bool_or(section == MESSENGER).alias("in_messenger"),
        )
    )


def get_audience_members(events: DataFrame, period_col: str) -> DataFrame:
    """Return one row per ``section``, user and ``period_col``. The ``app`` section includes users from either log.

    Rows are repartitioned by user before the explode, so downstream per-user windows need no additional shuffle.
    """
    memberships = F.array(
        F.when(F.col("in_feed"), FEED),
        F.when(F.col("in_messenger"), MESSENGER),
        F.lit(APP),
    )
    user_flags = compute_section_flags(events, period_col).repartition("user_id")
    members = user_flags.select(
        F.explode(memberships).alias("section"), "user_id", period_col
    )
    return members.filter(F.col("section").isNotNull())


def explode_participants(messages: DataFrame) -> DataFrame:
    """Explode each message into a sender row and a receiver row, distinguished by ``is_sender``."""
    participants = F.posexplode(F.array("user_id", "receiver_id")).alias(
        "side", "user_id"
    )
    exploded = messages.select(participants, "event_time", "event_date")
    return (
        filter_valid_events(exploded)
        .withColumn("is_sender", F.col("side") == 0)
        .drop("side")
    )
