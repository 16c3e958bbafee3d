"""Arithmetic on wall-clock (``timestamp_ntz``) values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.dates import REPORT_DELAY, dates_between


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(**kwargs: float) -> Column:
    """Create an interval literal from ``timedelta`` keyword arguments."""
    return F.lit(timedelta(**kwargs))


def to_local_time(timestamp: Column, time_zone: str) -> Column:
    """What the clocks of a zone, such as ``Europe/Helsinki``, show at a zoned timestamp."""
    utc_time = timestamp_literal(date(1970, 1, 1)) + interval_literal(
        microseconds=1
    ) * F.unix_micros(timestamp)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def tumbling_window_start(duration: str, time_column: str = "event_time") -> Column:
    """Return the start of the tumbling window for ``time_column``. Selecting it drops rows with a null timestamp."""
    return F.window(time_column, duration)["start"]


def event_hour() -> Column:
    """Truncate ``event_time`` to the hour, aliased as ``event_hour``. Selecting it drops rows with a null timestamp."""
    return tumbling_window_start("1 hour").alias("event_hour")


def time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as ``HH:MM:SS``."""
    return F.format_string(
        "%02d:%02d:%02d", F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def subtract_week_col(day: Column | str) -> Column:
    """Return the same weekday of the previous week."""
    return F.date_sub(day, 7)


def subtract_month_col(day: Column | str) -> Column:
    """Return the same day of the previous month, clamped to that month's last day."""
    return F.add_months(day, -1)


def report_date_col(run_time: Column) -> Column:
    """Return the report date for a run, which is the day before ``run_time``."""
    return F.date_sub(run_time.cast("date"), 1)


def due_time_col(report_date: Column) -> Column:
    """Return the time at which the report for ``report_date`` is due."""
    return report_date.cast("timestamp_ntz") + F.lit(REPORT_DELAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def build_date_spine(
    spark: SparkSession, first_date: date, last_date: date
) -> DataFrame:
    """Build a date spine with one ``event_date`` row per date in the range, to fill in dates with no events."""
    days_df = spark.range(len(dates_between(first_date, last_date)), numPartitions=1)
    return days_df.select(
        F.date_add(F.lit(first_date), F.col("id").cast("int")).alias("event_date")
    )


def build_hour_spine(
    spark: SparkSession, first_date: date, last_date: date
) -> DataFrame:
    """Build an hour spine with one ``event_hour`` row per hour in the date range."""
    hours_df = spark.range(
        24 * len(dates_between(first_date, last_date)), numPartitions=1
    )
    return hours_df.select(
        (timestamp_literal(first_date) + interval_literal(hours=1) * F.col("id")).alias(
            "event_hour"
        )
    )
