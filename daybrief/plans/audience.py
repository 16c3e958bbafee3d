"""Jobs for audience size, growth, churn and per-user engagement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.dates import DAY, window_start
from daybrief.functions.counts import count_likes, count_messages, count_views
from daybrief.operators import audience, engagement, funnels, sessions
from daybrief.plans.defaults import HISTORY_DAYS, REPORT_DATE
from daybrief.sources.tables import Tables


def app_audience_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the app's daily active users into feed only, messenger only and both."""
    return audience.compute_audience_split(Tables(spark, data_dir).events)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for every date, per section and app-wide."""
    first_date = window_start(report_date, history_days)
    return audience.compute_rolling_active_users(
        Tables(spark, data_dir).events, first_date, report_date
    )


def weekly_growth_accounting(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Count each week's new, retained and reactivated users, and those who churned since the previous week."""
    first_date = window_start(report_date, history_days)
    return audience.compute_growth_accounting(
        Tables(spark, data_dir).events, first_date, report_date
    )


def lapsed_users(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find users who were inactive in the last week but active the week before, for a win-back campaign."""
    tables = Tables(spark, data_dir)
    return engagement.find_lapsed_users(tables.feed, tables.messages, report_date)


def user_engagement_profile(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build one record per user as of the report date, with lifetime counts, active days and streaks."""
    tables = Tables(spark, data_dir)
    return engagement.build_engagement_profiles(
        tables.feed, tables.messages, report_date
    )


def messenger_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messenger adoption counts and time to adoption for each feed cohort."""
    tables = Tables(spark, data_dir)
    return funnels.compute_messenger_adoption(tables.feed, tables.messages)


def activation_funnel(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Build the view -> like -> message funnel over new accounts' first seven days, by sign-up week and channel.

    Only accounts whose seven-day window has closed by the end of the report date are included.
    """
    tables = Tables(spark, data_dir)
    first_signup = window_start(report_date, history_days)
    last_signup = report_date - funnels.ACTIVATION_DAYS * DAY
    return funnels.build_activation_funnel(
        tables.users, tables.feed, tables.messages, first_signup, last_signup
    )


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's feed and messenger events, splitting at inactivity gaps of more than 30 minutes."""
    events = Tables(spark, data_dir).events
    return sessions.merge_partial_sessions(
        sessions.build_partial_sessions(
            events, count_views(), count_likes(), count_messages()
        )
    )
