"""The eleven feed and messenger KPIs, at any grain.

Distinct counts are exact and use multi-stage aggregation, with the user (and the receiver) among the first stage's
grouping keys. Rows are always pre-aggregated before any shuffle keyed by the hour alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.counts import (
    count_likes,
    count_messages,
    count_views,
    sum_columns,
)
from daybrief.functions.ratios import ctr, truncated_ratio
from daybrief.functions.time import event_hour, week_start


def count_user_actions(feed: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``feed_events``, ``likes`` and ``views`` by ``keys`` and user."""
    return feed.groupBy(*keys, "user_id").agg(
        F.count("*").alias("feed_events"), count_likes(), count_views()
    )


def count_messages_by_contact(messages: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``messages`` by ``keys``, sender and receiver."""
    return messages.groupBy(*keys, "user_id", "receiver_id").agg(count_messages())


def aggregate_by_sender(contacts: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``count_messages_by_contact`` output to ``messages`` and distinct ``receivers`` by ``keys`` and sender."""
    return contacts.groupBy(*keys, "user_id").agg(
        *sum_columns("messages"), F.count("receiver_id").alias("receivers")
    )


def aggregate_by_sender_hour(messages: DataFrame) -> DataFrame:
    """Count ``messages`` and distinct ``receivers`` per hour and sender."""
    return aggregate_by_sender(
        count_messages_by_contact(messages, event_hour()), "event_hour"
    )


def compute_feed_kpis(per_user: DataFrame, *keys: str) -> DataFrame:
    """Compute the six feed KPIs by ``keys`` from ``count_user_actions`` output."""
    totals = per_user.groupBy(*keys).agg(
        F.count("user_id").alias("feed_users"), *sum_columns("likes", "views")
    )
    return totals.select(
        "*",
        ctr(),
        truncated_ratio("likes", "feed_users").alias("likes_per_user"),
        truncated_ratio("views", "feed_users").alias("views_per_user"),
    )


def compute_messenger_kpis(per_sender: DataFrame, *keys: str) -> DataFrame:
    """Compute the five messenger KPIs by ``keys`` from ``aggregate_by_sender`` output."""
    totals = per_sender.groupBy(*keys).agg(
        F.count("user_id").alias("senders"),
        *sum_columns("messages"),
        F.sum("receivers").alias("contact_pairs"),
    )
    return totals.select(
        "*",
        truncated_ratio("messages", "senders").alias("messages_per_sender"),
        truncated_ratio("contact_pairs", "senders").alias("contacts_per_sender"),
    )


def feed_hourly(feed: DataFrame) -> DataFrame:
    """Compute the feed KPIs for each hour with events."""
    return compute_feed_kpis(count_user_actions(feed, event_hour()), "event_hour")


def compute_hourly_messenger_kpis(messages: DataFrame) -> DataFrame:
    """Compute the messenger KPIs for each hour with events."""
    return compute_messenger_kpis(aggregate_by_sender_hour(messages), "event_hour")


def hourly_users(log: DataFrame) -> DataFrame:
    """Return the exact count of distinct ``users`` per hour."""
    return log.groupBy(event_hour()).agg(F.count_distinct("user_id").alias("users"))


def join_hourly_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute all eleven KPIs for the hours present in both logs."""
    return feed_hourly(feed).join(compute_hourly_messenger_kpis(messages), "event_hour")


def compute_daily_feed_kpis(
    feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily active users, views, likes and CTR for each date with events in the inclusive range."""
    per_user = count_user_actions(
        feed.filter(F.col("event_date").between(start_date, end_date)), "event_date"
    )
    daily = compute_feed_kpis(per_user, "event_date")
    return daily.select(
        "event_date", F.col("feed_users").alias("dau"), "views", "likes", "ctr"
    )


def aggregate_by_user_hour(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute feed and messenger counts per user and active hour."""
    has_user = F.col("user_id").isNotNull()
    feed_counts = count_user_actions(feed.filter(has_user), event_hour())
    message_counts = aggregate_by_sender_hour(messages.filter(has_user))
    count_cols = ["feed_events", "likes", "views", "messages", "receivers"]
    # Both sides are already partitioned by hour and user, so the join adds no shuffle.
    joined = feed_counts.join(message_counts, ["event_hour", "user_id"], "full")
    return joined.fillna(0, count_cols).select("user_id", "event_hour", *count_cols)


def compute_calendar_rollup(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute all eleven KPIs per day, week and month, with distinct counts over each whole period."""
    has_date = F.col("event_date").isNotNull()
    keys = ["grain", "period_start"]
    user_days = _explode_time_grains(
        count_user_actions(feed.filter(has_date), "event_date")
    )
    contact_days = _explode_time_grains(
        count_messages_by_contact(messages.filter(has_date), "event_date")
    )
    per_user = user_days.groupBy(*keys, "user_id").agg(*sum_columns("likes", "views"))
    contacts = contact_days.groupBy(*keys, "user_id", "receiver_id").agg(
        *sum_columns("messages")
    )
    return _compute_all_kpis(per_user, aggregate_by_sender(contacts, *keys), keys)


def compute_daily_kpis_by(
    feed: DataFrame, messages: DataFrame, users: DataFrame, attribute: str
) -> DataFrame:
    """Compute all eleven KPIs by date and ``attribute`` for ``users``, which must have one row per user."""
    per_user = count_user_actions(feed, "event_date")
    per_sender = aggregate_by_sender(
        count_messages_by_contact(messages, "event_date"), "event_date"
    )
    return _compute_all_kpis(
        per_user.join(users, "user_id"),
        per_sender.join(users, "user_id"),
        ["event_date", attribute],
    )


def _compute_all_kpis(
    per_user: DataFrame, per_sender: DataFrame, keys: list[str]
) -> DataFrame:
    joined = compute_feed_kpis(per_user, *keys).join(
        compute_messenger_kpis(per_sender, *keys), keys, "full"
    )
    return joined.fillna(
        0, ["feed_users", "likes", "views", "senders", "messages", "contact_pairs"]
    )


def _explode_time_grains(daily: DataFrame) -> DataFrame:
    day = F.col("event_date")
    period_starts = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        F.trunc(day, "month"),
    )
    return daily.select("*", F.explode(period_starts).alias("grain", "period_start"))
