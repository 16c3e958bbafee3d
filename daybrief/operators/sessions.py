"""Sessionization: split each user's events at inactivity gaps of more than 30 minutes.

Events in the same 30-minute tumbling window always share a session, so they are pre-aggregated into a partial session.
Only partial sessions are sorted, and even a continuously active user has at most 48 of them per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_columns
from daybrief.functions.time import interval_literal, tumbling_window_start
from daybrief.operators.activity import filter_valid_events

GAP_MINUTES = 30


def build_partial_sessions(events: DataFrame, *extra_counts: Column) -> DataFrame:
    """Build one partial session per user and tumbling window, with an ``events`` count and any ``extra_counts``."""
    grouped = filter_valid_events(events).groupBy(
        "user_id", tumbling_window_start(f"{GAP_MINUTES} minutes").alias("slot")
    )
    start = F.min("event_time").alias("session_start")
    end = F.max("event_time").alias("session_end")
    return grouped.agg(start, end, F.count("*").alias("events"), *extra_counts).drop(
        "slot"
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions, which may overlap, into numbered sessions and sum their counts."""
    count_columns = partial_sessions.drop(
        "user_id", "session_start", "session_end"
    ).columns
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + interval_literal(
        minutes=GAP_MINUTES
    )
    return (
        partial_sessions.withColumn("after_pause", is_new_session)
        .withColumn("session_no", F.count_if("after_pause").over(user_window) + 1)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*count_columns),
        )
    )
