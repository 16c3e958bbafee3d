"""KPI tables for dashboards: by hour, by calendar period, by segment and by user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.dates import WEEK, window_start
from daybrief.operators import alerts, engagement, kpis, segments
from daybrief.plans.defaults import HISTORY_DAYS, REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.sources.tsv import publish_tsv
from daybrief.storage.workspace import output_folder


def feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six hourly feed KPIs over the full history."""
    return kpis.feed_hourly(Tables(spark, data_dir).feed)


def feed_hourly_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the hourly feed KPIs as TSV for a dashboard."""
    return publish_tsv(
        feed_hourly(spark, data_dir),
        output_folder(spark, output, "feed_hourly_extract"),
    )


def messenger_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five hourly messenger KPIs over the full history."""
    return kpis.compute_hourly_messenger_kpis(Tables(spark, data_dir).messages)


def user_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for the hourly KPIs: likes, views, messages and distinct receivers per user and hour."""
    tables = Tables(spark, data_dir)
    return kpis.aggregate_by_user_hour(tables.feed, tables.messages)


def kpi_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven KPIs per day, week and month, with exact distinct counts at each grain."""
    tables = Tables(spark, data_dir)
    return kpis.compute_calendar_rollup(tables.feed, tables.messages)


def kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed and messenger KPIs by operating system, acquisition channel and country."""
    tables = Tables(spark, data_dir)
    return segments.compute_daily_kpis_by_segment(tables.events, tables.users)


def dau_change_drivers(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Break down the week-over-week change in daily active feed users by segment.

    The first week of the history serves only as the baseline.
    """
    tables = Tables(spark, data_dir)
    start_date = window_start(report_date, history_days) + WEEK
    return segments.compute_weekly_change_by_segment(
        tables.feed, tables.users, start_date, report_date
    )


def kpi_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Detect hourly KPI outliers using IQR bounds from the same hour of day over the previous two weeks.

    The first two weeks of the history serve only as the baseline.
    """
    tables = Tables(spark, data_dir)
    start_date = window_start(report_date, history_days - alerts.BASELINE_DAYS)
    return alerts.detect_iqr_alerts(
        tables.feed, tables.messages, start_date, report_date
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed activity by weekday and hour in each user's local time zone."""
    tables = Tables(spark, data_dir)
    return segments.build_local_hour_profile(tables.feed, tables.users)


def user_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of views, likes and messages per user, and the top 1%'s share.

    These expose skew that per-user means hide.
    """
    tables = Tables(spark, data_dir)
    return engagement.compute_activity_percentiles(tables.feed, tables.messages)
