"""Raw event log row counts, used to distinguish changes in user behaviour from changes in data delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.ratios import percent_change
from daybrief.functions.text import direction
from daybrief.functions.time import (
    subtract_month_col,
    report_date_col,
    time_of_day,
    subtract_week_col,
)
from daybrief.operators import quality
from daybrief.sources.tables import Tables


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per section and hour."""
    return Tables(spark, data_dir).per_section(quality.hourly_volume)


def volume_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per section and hour of day across all dates."""
    event_hour = F.col("event_hour")
    group_keys = (
        "section",
        F.hour(event_hour).alias("hour"),
        time_of_day(event_hour).alias("time_of_day"),
    )
    return (
        hourly_volume(spark, data_dir)
        .groupBy(*group_keys)
        .agg(F.sum("row_count").alias("row_count"))
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per section and event date. Rows without a timestamp are grouped under a null date."""
    return Tables(spark, data_dir).per_section(quality.daily_volume)


def volume_beside_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's row count with the count from one week earlier."""
    return _join_prior_period(
        daily_volume(spark, data_dir), subtract_week_col("event_date")
    )


def volume_beside_month_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's row count with the count from one calendar month earlier."""
    return _join_prior_period(
        daily_volume(spark, data_dir), subtract_month_col("event_date")
    )


def weekly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week percent change in daily row count and its direction."""
    return _compute_volume_change(volume_beside_week_ago(spark, data_dir))


def monthly_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month percent change in daily row count and its direction."""
    return _compute_volume_change(volume_beside_month_ago(spark, data_dir))


def arrivals_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded on each report's run date: in total, for that report, and arriving late for older reports."""
    events_df = Tables(spark, data_dir).events.withColumn(
        "report_date", report_date_col(F.col("loaded_at"))
    )
    return events_df.groupBy("section", "report_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("event_date") == F.col("report_date")).alias(
            "for_this_report"
        ),
        F.count_if(F.col("event_date") < F.col("report_date")).alias(
            "for_older_reports"
        ),
    )


def _join_prior_period(daily_df: DataFrame, prior_date: Column) -> DataFrame:
    current_df = daily_df.filter(F.col("event_date").isNotNull())
    prior_df = current_df.toDF("section", "earlier_date", "earlier_rows")
    joined_df = current_df.withColumn("earlier_date", prior_date).join(
        prior_df, ["section", "earlier_date"], "left"
    )
    return joined_df.select(
        "section", "event_date", "row_count", "earlier_date", "earlier_rows"
    ).fillna(0)


def _compute_volume_change(df: DataFrame) -> DataFrame:
    change_pct = percent_change(F.col("row_count"), F.col("earlier_rows")).alias(
        "change_pct"
    )
    return df.select("section", "event_date", change_pct).withColumn(
        "direction", direction(F.col("change_pct"))
    )
