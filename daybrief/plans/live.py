"""Streaming jobs. Each processes the log files added since its last run on ``output`` and returns its result table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.dates import WEEK, window_start
from daybrief.operators.activity import union_sections
from daybrief.plans.defaults import HISTORY_DAYS, REPORT_DATE
from daybrief.sources.tables import Tables
from daybrief.storage.workspace import output_folder
from daybrief.streaming.alerts import WeekOverWeekAlerts
from daybrief.streaming.cohorts import CohortCounts
from daybrief.streaming.hourly import FeedHours, MessengerHours, SummaryHours
from daybrief.streaming.resends import DeduplicatedMessages
from daybrief.streaming.sessions import FeedSessions


def stream_feed_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the hourly feed KPIs as events arrive, without waiting for the morning batch run."""
    feed = Tables(spark, data_dir).stream("feed_actions", files_per_batch)
    return FeedHours(
        spark, output_folder(spark, output, "stream_feed_hourly")
    ).catch_up(feed)


def stream_messenger_hourly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update hourly messenger KPIs, finalizing each window an hour after it ends and counting late rows separately."""
    messages = Tables(spark, data_dir).stream("message_actions", files_per_batch)
    return MessengerHours(
        spark, output_folder(spark, output, "stream_messenger_hourly")
    ).catch_up(messages)


def stream_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Combine the feed and messenger streams into one hourly summary, including the count of users active in both."""
    tables = Tables(spark, data_dir)
    feed, messages = (
        tables.stream(source, files_per_batch)
        for source in ("feed_actions", "message_actions")
    )
    table = SummaryHours(spark, output_folder(spark, output, "stream_hourly_summary"))
    return table.catch_up(union_sections(feed, messages))


def stream_feed_cohorts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily feed cohorts, reassigning a user when a late event predates their cohort date."""
    feed = Tables(spark, data_dir).stream("feed_actions", files_per_batch)
    return CohortCounts(
        spark, output_folder(spark, output, "stream_feed_cohorts")
    ).catch_up(feed)


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate messages so each is emitted exactly once, even if a client resends it days later."""
    messages = Tables(spark, data_dir).stream("message_actions", files_per_batch)
    return DeduplicatedMessages(
        spark, output_folder(spark, output, "stream_drop_resends")
    ).catch_up(messages)


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize feed events incrementally, merging sessions when a late event closes the gap between them."""
    feed = Tables(spark, data_dir).stream("feed_actions", files_per_batch)
    return FeedSessions(
        spark, output_folder(spark, output, "stream_feed_sessions")
    ).catch_up(feed)


def stream_week_ago_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Maintain active alerts for hours whose views differ by at least 50% from the same hour a week earlier.

    The first week of the history serves only as the baseline.
    """
    feed = Tables(spark, data_dir).stream("feed_actions", files_per_batch)
    start_date = window_start(report_date, history_days) + WEEK
    table = WeekOverWeekAlerts(
        spark,
        output_folder(spark, output, "stream_week_ago_alerts"),
        start_date,
        report_date,
    )
    return table.catch_up(feed)
