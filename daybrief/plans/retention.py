"""Cohort and retention jobs. ``run_time`` is the cutoff for counting events and defaults to the report's due time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybrief.operators import activity, cohorts, retention
from daybrief.plans.defaults import REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.sources.tsv import publish_tsv
from daybrief.storage.workspace import output_folder


def feed_cohorts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export active feed user counts by day for the last seven daily cohorts as TSV."""
    cohort_counts = cohorts.recent_cohorts(
        Tables(spark, data_dir).feed, report_date, run_time
    )
    return publish_tsv(
        cohort_counts, output_folder(spark, output, f"feed_cohorts/{report_date}")
    )


def messenger_cohorts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export active sender counts by day for the last seven daily cohorts as sorted TSV."""
    cohort_counts = cohorts.recent_cohorts(
        Tables(spark, data_dir).messages, report_date, run_time
    )
    sorted_counts = cohort_counts.orderBy("cohort_date", "activity_date")
    return publish_tsv(
        sorted_counts, output_folder(spark, output, f"messenger_cohorts/{report_date}")
    )


def feed_retention(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the day-N retention matrix for the last seven feed cohorts."""
    return cohorts.build_retention_matrix(
        cohorts.recent_cohorts(Tables(spark, data_dir).feed, report_date, run_time)
    )


def messenger_retention(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the day-N retention matrix for the last seven sender cohorts, counting only sent messages as activity."""
    return cohorts.build_retention_matrix(
        cohorts.recent_cohorts(Tables(spark, data_dir).messages, report_date, run_time)
    )


def messenger_cohorts_participants(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute messenger cohorts and retention, counting both senders and receivers as active."""
    participants = activity.explode_participants(Tables(spark, data_dir).messages)
    return cohorts.with_retention(
        cohorts.recent_cohorts(participants, report_date, run_time)
    ).drop("cohort_size")


def cohort_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort analysis base table: each user's active days per section, with cohort date and age."""
    return Tables(spark, data_dir).per_section(activity.cohort_user_days)


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the full weekly cohort retention triangle for feed, messenger and the whole app."""
    return retention.compute_weekly_retention(
        Tables(spark, data_dir).events, report_date
    )


def retention_curve_by_channel(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    last_period: int = 28,
) -> DataFrame:
    """Compute day-N and rolling feed retention per acquisition channel, pooled over cohorts that have reached day N."""
    tables = Tables(spark, data_dir)
    return retention.compute_pooled_retention_curve(
        tables.feed, tables.users, "channel", report_date, last_period
    )


def retention_decay_fit(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Fit a decay curve to each daily cohort and project its day-90 retention."""
    return Tables(spark, data_dir).per_section(retention.decay_fit, report_date)
