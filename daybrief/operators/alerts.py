"""Detect hourly KPI anomalies against the same hour on earlier days. Hours with no rows count as 0."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import DAY, WEEK
from daybrief.functions.counts import sum_columns
from daybrief.functions.text import direction
from daybrief.functions.time import build_hour_spine, timestamp_literal
from daybrief.operators.kpis import feed_hourly, compute_hourly_messenger_kpis

MONITORED_METRICS = ("feed_users", "senders", "views", "likes", "messages")

# The baseline is the same hour on the previous 14 days. Its 4th and 11th sorted values are Q1 and Q3.
BASELINE_DAYS = 14
QUARTILE_POSITIONS = (4, 11)
IQR_MULTIPLIER = 3

# Alert when views change by at least 50% week over week and the baseline hour had at least 10 views.
MIN_CHANGE_PCT = 50
MIN_BASELINE_VIEWS = 10


def detect_iqr_alerts(
    feed: DataFrame, messages: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return hours in the date range where a metric is more than three IQRs below its baseline Q1 or above Q3."""
    baseline_start = first_date - BASELINE_DAYS * DAY
    in_range = F.col("event_date").between(baseline_start, last_date)
    combined_kpis = feed_hourly(feed.filter(in_range)).unionByName(
        compute_hourly_messenger_kpis(messages.filter(in_range)),
        allowMissingColumns=True,
    )
    hourly = _fill_missing_hours(
        combined_kpis, MONITORED_METRICS, baseline_start, last_date
    )
    hour_window = Window.partitionBy("metric", F.hour("event_hour")).orderBy(
        "event_hour"
    )
    baseline = F.sort_array(
        F.collect_list("value").over(hour_window.rowsBetween(-BASELINE_DAYS, -1))
    )
    with_baseline = (
        hourly.unpivot("event_hour", list(MONITORED_METRICS), "metric", "value")
        .withColumn("baseline", baseline)
        .filter(F.col("event_hour") >= timestamp_literal(first_date))
    )
    q1, q3 = (F.get("baseline", position - 1) for position in QUARTILE_POSITIONS)
    value = F.col("value")
    lower = q1 - IQR_MULTIPLIER * (q3 - q1)
    upper = q3 + IQR_MULTIPLIER * (q3 - q1)
    return with_baseline.filter(~value.between(lower, upper)).select(
        "metric",
        "event_hour",
        "value",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        direction(value - upper).alias("direction"),
    )


def detect_week_over_week_alerts(
    hourly_views: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return hours in the date range where ``views`` changed by at least 50% week over week."""
    hour_of_week_window = Window.partitionBy(
        F.weekday("event_hour"), F.hour("event_hour")
    ).orderBy("event_hour")
    hourly = _fill_missing_hours(hourly_views, ("views",), first_date - WEEK, last_date)
    baseline_views = F.col("views_week_ago")
    change_pct = F.try_divide((F.col("views") - baseline_views) * 100, baseline_views)
    return (
        hourly.withColumn("views_week_ago", F.lag("views").over(hour_of_week_window))
        .filter(
            (baseline_views >= MIN_BASELINE_VIEWS)
            & (F.abs(change_pct) >= MIN_CHANGE_PCT)
        )
        .withColumns({"change_pct": change_pct, "direction": direction(change_pct)})
    )


def _fill_missing_hours(
    hourly: DataFrame, metrics: tuple[str, ...], first_date: date, last_date: date
) -> DataFrame:
    filtered = hourly.filter(
        F.col("event_hour").cast("date").between(first_date, last_date)
    )
    spine = build_hour_spine(hourly.sparkSession, first_date, last_date)
    return (
        filtered.unionByName(spine, allowMissingColumns=True)
        .groupBy("event_hour")
        .agg(*sum_columns(*metrics))
    )
