"""Per-user engagement metrics. ``events`` is the union of both logs from ``activity.union_sections``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import WEEK, window_start
from daybrief.functions.counts import (
    count_likes,
    count_messages,
    count_views,
    sum_if,
    sum_columns,
)
from daybrief.operators.activity import (
    FEED,
    MESSENGER,
    filter_valid_events,
    union_sections,
)
from daybrief.operators.histograms import (
    percentile_position,
    value_at,
    with_cumulative_counts,
)
from daybrief.operators.kpis import (
    count_user_actions,
    count_messages_by_contact,
    aggregate_by_sender,
)
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize


def count_daily_activity(events: DataFrame, until: date | None = None) -> DataFrame:
    """Count ``events``, ``feed_events``, ``views``, ``likes`` and ``messages`` per user and active date."""
    return (
        filter_valid_events(events, until)
        .groupBy("user_id", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("section") == FEED).alias("feed_events"),
            count_views(),
            count_likes(),
            count_messages(),
        )
    )


def count_lifetime_activity(events: DataFrame) -> DataFrame:
    """Count ``views``, ``likes``, ``messages`` and ``active_days`` per user."""
    daily = count_daily_activity(events)
    return daily.groupBy("user_id").agg(
        *sum_columns("views", "likes", "messages"), F.count("*").alias("active_days")
    )


def build_engagement_profiles(
    feed: DataFrame, messages: DataFrame, report_date: date
) -> DataFrame:
    """Compute each user's active days, streaks and lifetime counts as of the end of the report date."""
    count_cols = ["views", "likes", "messages"]
    day_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    streaks = (
        count_daily_activity(union_sections(feed, messages), report_date)
        .withColumn("streak", F.date_sub("event_date", day_number))
        .groupBy("user_id", "streak")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("days"),
            *sum_columns(*count_cols),
        )
    )
    profiles = streaks.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        sum_if(F.col("last_date") == report_date, "days").alias("current_streak"),
        *sum_columns(*count_cols),
    )
    senders = aggregate_by_sender(
        count_messages_by_contact(filter_valid_events(messages, report_date))
    )
    contacts = senders.select("user_id", F.col("receivers").alias("contacts"))
    return profiles.join(contacts, "user_id", "left").fillna(0, ["contacts"])


def find_lapsed_users(
    feed: DataFrame, messages: DataFrame, report_date: date
) -> DataFrame:
    """Find users last active in the week before last and count the messages they have received since."""
    week_end = report_date - WEEK
    week_start = window_start(week_end, 7)
    max_times = (
        F.max(F.when(F.col("section") == name, F.col("event_time"))).alias(name)
        for name in (FEED, MESSENGER)
    )
    daily = (
        filter_valid_events(union_sections(feed, messages), report_date)
        .groupBy("user_id", "event_date")
        .agg(*max_times)
    )

    last_feed = F.max(FEED)
    last_message = F.max(MESSENGER)
    last_event = F.greatest(last_feed, last_message)
    last_section = (
        F.when(last_feed == last_message, "both")
        .when(last_feed == last_event, FEED)
        .otherwise(MESSENGER)
    )
    users = daily.groupBy("user_id").agg(
        last_event.alias("last_event"),
        last_section.alias("last_section"),
        F.datediff(F.lit(report_date), F.max("event_date")).alias("days_silent"),
        F.count("*").alias("active_days"),
    )
    lapsed = materialize(
        users.filter(F.col("last_event").cast("date").between(week_start, week_end))
    )

    recent_messages = messages.filter(
        F.col("event_date").between(week_start, report_date)
    )
    received = recent_messages.select(
        F.col("receiver_id").alias("user_id"), "event_time"
    )
    pending_counts = (
        lookup_join(received, lapsed.select("user_id", "last_event"), "user_id")
        .filter(F.col("event_time") > F.col("last_event"))
        .groupBy("user_id")
        .agg(F.count("*").alias("waiting_messages"))
    )
    return lapsed.join(pending_counts, "user_id", "left").fillna(
        0, ["waiting_messages"]
    )


def compute_activity_percentiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of views, likes and messages per user, and the share of the top 1% of users.

    Per-user counts that sum to n have at most about sqrt(2n) distinct values, so each daily histogram stays
    small regardless of the number of users.
    """
    keys = ["event_date", "metric"]
    feed_metrics = count_user_actions(filter_valid_events(feed), "event_date").unpivot(
        "event_date", ["views", "likes"], "metric", "value"
    )
    sent_counts = (
        filter_valid_events(messages)
        .groupBy("event_date", "user_id")
        .agg(count_messages())
    )
    message_metrics = sent_counts.unpivot("event_date", ["messages"], "metric", "value")
    histogram = (
        feed_metrics.unionByName(message_metrics)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"))
    )

    value, weight = F.col("value"), F.col("weight")
    cutoff_rank = F.col("total") - percentile_position(1)
    top_user_count = F.greatest(F.least(weight, F.col("reach") - cutoff_rank), F.lit(0))
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("users"),
            (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
            *(
                value_at(percentile_position(percent)).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value * top_user_count), F.sum(value * weight)).alias(
                "top_share"
            ),
        )
    )
