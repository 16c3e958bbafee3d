"""Intermediate tables between the raw logs and the report, for tracing an unexpected value to its source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.dates import window_start
from daybrief.functions.counts import (
    LIKE,
    VIEW,
    count_likes,
    count_messages,
    count_views,
    is_action,
    sum_columns,
)
from daybrief.functions.ratios import ctr
from daybrief.functions.time import event_hour
from daybrief.operators import activity, cohorts, comparison, content, kpis, narrative
from daybrief.operators.comparison import CURRENT, METRICS, MONTH_AGO, WEEK_AGO
from daybrief.plans.defaults import REPORT_DATE
from daybrief.plans.report import retention_heatmap
from daybrief.sources.tables import Tables

_SECTION = ["section"]


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed log columns used by the report."""
    return Tables(spark, data_dir).feed.select("user_id", "action", "event_time")


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the messenger log columns used by the report."""
    return Tables(spark, data_dir).messages.select(
        "user_id", "receiver_id", "event_time"
    )


def report_day_events(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the feed and messenger events in the report's current series."""
    return Tables(spark, data_dir).events.filter(
        comparison.in_series(CURRENT, report_date, report_date)
    )


def week_ago_events(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the feed and messenger events in the report's week-ago series."""
    return Tables(spark, data_dir).events.filter(
        comparison.in_series(WEEK_AGO, report_date, report_date)
    )


def month_ago_events(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the feed and messenger events in the report's month-ago series."""
    return Tables(spark, data_dir).events.filter(
        comparison.in_series(MONTH_AGO, report_date, report_date)
    )


def views_and_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed events counted as views or likes in the hourly KPIs."""
    return activity.filter_valid_events(Tables(spark, data_dir).feed).filter(
        is_action(VIEW, LIKE)
    )


def user_hour_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events, likes and views per hour and user."""
    return kpis.count_user_actions(Tables(spark, data_dir).feed, event_hour())


def sender_hour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour and sender."""
    return (
        Tables(spark, data_dir)
        .messages.groupBy(event_hour(), "user_id")
        .agg(count_messages())
    )


def sender_hour_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receivers per hour and sender."""
    return kpis.aggregate_by_sender_hour(Tables(spark, data_dir).messages).drop(
        "messages"
    )


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time feed event count, likes, views and CTR per user."""
    return kpis.count_user_actions(
        activity.filter_valid_events(Tables(spark, data_dir).feed)
    ).select("*", ctr())


def post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time likes, views and CTR per post."""
    interactions = content.filter_views_and_likes(Tables(spark, data_dir).feed)
    return (
        interactions.groupBy("post_id")
        .agg(count_likes(), count_views())
        .select("*", ctr())
    )


def hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user counts per section and hour."""
    return Tables(spark, data_dir).per_section(kpis.hourly_users)


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-user counts by hour to get the hourly KPI totals."""
    tables = Tables(spark, data_dir)
    actions = kpis.count_user_actions(tables.feed, event_hour())
    sent = kpis.aggregate_by_sender_hour(tables.messages)
    per_user = actions.unionByName(sent, allowMissingColumns=True)
    return per_user.groupBy("event_hour").agg(
        *sum_columns("likes", "views", "messages", "receivers")
    )


def shared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eleven KPIs for every hour with events in both logs."""
    tables = Tables(spark, data_dir)
    return kpis.join_hourly_kpis(tables.feed, tables.messages)


def compared_metrics(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the seven comparison KPIs per series and hour, before dropping hours missing from any series."""
    return _build_period_summary(spark, data_dir, report_date).select(
        "series", "hour", *(metric.name for metric in METRICS)
    )


def aligned_hours(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Pivot the seven comparison KPIs by series, keeping only hours present in all three series."""
    return comparison.pivot_series(
        _build_period_summary(spark, data_dir, report_date), METRICS
    ).drop("report_date")


def ordered_lines(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the report's line chart values in plotting order."""
    sort_cols = ["metric", "series", "hour"]
    return (
        comparison.align_series_values(
            _build_period_summary(spark, data_dir, report_date)
        )
        .select(*sort_cols, "value")
        .orderBy(*sort_cols)
    )


def series_means(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the unrounded mean and the number of contributing hours per metric and series."""
    grouped = comparison.align_series_values(
        _build_period_summary(spark, data_dir, report_date)
    ).groupBy("metric", "series")
    return grouped.agg(
        F.count("value").alias("hours"), F.avg("value").alias("mean_value")
    )


def kpi_sentences(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the report text with one row per sentence."""
    changes = comparison.compute_kpi_changes(
        comparison.align_series_values(
            _build_period_summary(spark, data_dir, report_date)
        )
    )
    return changes.select(
        "section",
        "position",
        "metric",
        narrative.format_change_sentence().alias("sentence"),
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first active date per section."""
    return Tables(spark, data_dir).per_section(activity.first_seen)


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct active dates per section."""
    return Tables(spark, data_dir).per_section(activity.active_days)


def recent_newcomers(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the users in the report's seven cohorts."""
    in_window = F.col("cohort_date").between(
        window_start(report_date, cohorts.COHORT_DAYS), report_date
    )
    return first_seen(spark, data_dir).filter(in_window)


def feed_cohort_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's active dates with the cohort date and cohort age."""
    return activity.with_cohort(activity.active_days(Tables(spark, data_dir).feed))


def participant_cohort_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each user sent or received a message, with the cohort date and cohort age."""
    return activity.with_cohort(
        activity.active_days(
            activity.explode_participants(Tables(spark, data_dir).messages)
        )
    )


def all_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per section, cohort and date over the full history."""
    return Tables(spark, data_dir).per_section(cohorts.all_cohorts)


def all_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cohort size and retention rate to ``all_cohort_counts``."""
    return cohorts.with_retention(all_cohort_counts(spark, data_dir), _SECTION)


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 retention for every cohort in the history."""
    return cohorts.build_retention_matrix(
        all_cohort_counts(spark, data_dir), 1, _SECTION
    ).drop("day_0")


def user_days_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active user-days by section and cohort age in days."""
    return (
        all_cohort_counts(spark, data_dir)
        .groupBy("section", "period")
        .agg(F.sum("users").alias("user_days"))
    )


def ordered_cohorts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the user counts for both retention heatmaps, ordered by cohort and activity date."""
    return _get_recent_cohorts(spark, data_dir, report_date).orderBy(
        "cohort_date", "activity_date", "section"
    )


def cohort_user_matrix(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return both heatmaps as user counts instead of retention rates."""
    return cohorts.pivot_periods(
        _get_recent_cohorts(spark, data_dir, report_date),
        ["section", "cohort_date"],
        "users",
    )


def cohort_label_matrix(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return both heatmaps as percentage labels, leaving cells with no active users blank."""
    return cohorts.pivot_periods(
        retention_heatmap(spark, data_dir, report_date),
        ["section", "cohort_date"],
        "label",
    )


def cohort_shade_matrix(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return both heatmaps as color intensities from 0 to 1, normalized per column."""
    return cohorts.pivot_periods(
        retention_heatmap(spark, data_dir, report_date),
        ["section", "cohort_date"],
        "shade",
    )


def _build_period_summary(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return comparison.build_period_summary(
        tables.feed, tables.messages, report_date, report_date
    )


def _get_recent_cohorts(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    return Tables(spark, data_dir).per_section(cohorts.recent_cohorts, report_date)
