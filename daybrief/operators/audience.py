"""Audience size and churn metrics. ``events`` is the union of both logs, as returned by ``activity.union_sections``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import DAY, WEEK, start_of_week, window_start
from daybrief.functions.counts import sum_if, sum_columns
from daybrief.functions.time import build_date_spine, week_start
from daybrief.operators.activity import (
    AUDIENCES,
    get_audience_members,
    replicate_per_section,
    compute_section_flags,
)

# Rolling window lengths, in days, for daily, weekly and monthly active users.
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def compute_audience_split(events: DataFrame) -> DataFrame:
    """Count daily active users by the sections they used."""
    in_feed = F.col("in_feed")
    in_messenger = F.col("in_messenger")
    return (
        compute_section_flags(events, "event_date")
        .groupBy("event_date")
        .agg(
            F.count_if(~in_messenger).alias("feed_only"),
            F.count_if(~in_feed).alias("messenger_only"),
            F.count_if(in_feed & in_messenger).alias("both_sections"),
            F.count("*").alias("app_dau"),
        )
    )


def compute_rolling_active_users(
    events: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness per section and date in the range.

    Each active day starts a span that ends before the user's next active day, so a user counts at most once per
    date. This turns distinct counts into sums and lets users be aggregated before spans are exploded into dates.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    window_events = events.filter(
        F.col("event_date").between(
            window_start(first_date, max_window_days), last_date
        )
    )
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("section", "user_id").orderBy("event_date")
    )
    spans = (
        get_audience_members(window_events, "event_date")
        .withColumn(
            "stands_for",
            F.least(F.datediff(next_active_date, "event_date"), F.lit(max_window_days)),
        )
        .groupBy("section", "event_date", "stands_for")
        .agg(F.count("*").alias("users"))
    )
    users_by_recency = spans.withColumn(
        "days_silent", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
    )
    users_by_recency = users_by_recency.withColumn(
        "event_date", F.date_add("event_date", "days_silent")
    )
    spine = replicate_per_section(
        build_date_spine(events.sparkSession, first_date, last_date), AUDIENCES
    )
    counts = (
        sum_if(F.col("days_silent") < days, "users").alias(name)
        for name, days in ACTIVE_USER_WINDOWS.items()
    )
    return (
        users_by_recency.filter(F.col("event_date").between(first_date, last_date))
        .unionByName(spine, allowMissingColumns=True)
        .groupBy("section", "event_date")
        .agg(*counts)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def get_active_weeks(events: DataFrame, last_date: date) -> DataFrame:
    """Return one row per section, user and active ``week_start``, using events up to and including ``last_date``."""
    events_to_date = events.filter(F.col("event_date") <= last_date)
    return get_audience_members(
        events_to_date.withColumn("week_start", week_start("event_date")), "week_start"
    )


def compute_growth_accounting(
    events: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Count new, retained, returned and churned users per section for each week that overlaps the date range."""
    first_week = start_of_week(first_date)
    last_week = start_of_week(last_date)
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("section", "user_id").orderBy("week_start")
    )
    gap_days = F.col("days_away")
    weekly = (
        get_active_weeks(events, last_week + WEEK - DAY)
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("section", "week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
        )
    )
    week_spine = build_date_spine(
        events.sparkSession, first_week - WEEK, last_week
    ).filter(F.weekday("event_date") == 0)
    weekly_filled = (
        weekly.unionByName(
            replicate_per_section(week_spine.toDF("week_start"), AUDIENCES),
            allowMissingColumns=True,
        )
        .groupBy("section", "week_start")
        .agg(
            *sum_columns(
                "active_users", "new_users", "retained_users", "returned_users"
            )
        )
    )
    previous_active_users = F.lag("active_users").over(
        Window.partitionBy("section").orderBy("week_start")
    )
    with_churn = weekly_filled.withColumn(
        "lost_users", previous_active_users - F.col("retained_users")
    )
    return with_churn.filter(F.col("week_start") >= first_week)
