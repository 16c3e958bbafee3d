"""Approximate aggregations for when exact counts are too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.dates import window_start
from daybrief.operators import sketches
from daybrief.plans.defaults import HISTORY_DAYS, REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.storage.partitions import replace_partitions, replace_table
from daybrief.storage.workspace import output_folder


def approx_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly active users for the feed and messenger."""
    return Tables(spark, data_dir).per_section(sketches.hourly_users)


def approx_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
    refresh_from: date | None = None,
) -> DataFrame:
    """Store a distinct-user sketch per section and date, and estimate rolling active users from the sketches.

    If ``refresh_from`` is set, only logs from that date onward are read; earlier dates keep their stored sketches.
    """
    output_dir = output_folder(spark, output, "approx_rolling_active_users")
    new_sketches = Tables(spark, data_dir).per_section(
        sketches.daily_user_sketches, refresh_from
    )
    stored_sketches = replace_partitions(
        new_sketches, f"{output_dir}/sketches", "event_date"
    )
    estimates = sketches.estimate_rolling_active_users(
        stored_sketches, window_start(report_date, history_days), report_date
    )
    return replace_table(estimates, f"{output_dir}/estimates")


def approx_returning_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in active feed users for each pair of dates."""
    return sketches.estimate_audience_overlap(Tables(spark, data_dir).feed)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles to check whether the morning run waits long enough for late events."""
    return Tables(spark, data_dir).per_section(sketches.arrival_delays)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that generate a large share of a log's events and skew its per-user KPIs."""
    tables = Tables(spark, data_dir)
    return sketches.find_heavy_hitters(tables.feed, tables.messages)
