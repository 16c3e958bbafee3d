"""Compare a report date's hourly KPIs with the same day one week and one calendar month earlier.

Every step is keyed by ``report_date``, so the same query plan handles both a daily run and a multi-date backfill.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import WEEK, subtract_month
from daybrief.functions.ratios import divide_half_even, to_hundredths, percent_change
from daybrief.functions.text import direction
from daybrief.functions.time import time_of_day
from daybrief.operators.activity import FEED, MESSENGER
from daybrief.operators.kpis import join_hourly_kpis


class Metric(NamedTuple):
    """A KPI compared in the report, with its display position and label within its section."""

    section: str
    position: int
    name: str
    label: str


FEED_METRICS = (
    Metric(FEED, 1, "feed_users", "Mean hourly feed users"),
    Metric(FEED, 2, "likes_per_user", "Likes per user"),
    Metric(FEED, 3, "views_per_user", "Views per user"),
    Metric(FEED, 4, "ctr", "CTR"),
)
MESSENGER_METRICS = (
    Metric(MESSENGER, 1, "senders", "Mean hourly senders"),
    Metric(MESSENGER, 2, "messages_per_sender", "Messages per sender"),
    Metric(MESSENGER, 3, "contacts_per_sender", "Contacts per sender"),
)
METRICS = FEED_METRICS + MESSENGER_METRICS

CURRENT, WEEK_AGO, MONTH_AGO = SERIES = ("current", "week_ago", "month_ago")
BASELINES = {"week": WEEK_AGO, "month": MONTH_AGO}


def in_series(series: str, first_date: date, last_date: date) -> Column:
    """Return a predicate matching event dates that belong to ``series`` for any report date in the range."""
    bounds = {
        CURRENT: (first_date, last_date),
        WEEK_AGO: (first_date - WEEK, last_date - WEEK),
        MONTH_AGO: (subtract_month(first_date), subtract_month(last_date)),
    }
    return F.col("event_date").between(*bounds[series])


def build_period_summary(
    feed: DataFrame, messages: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Compute the eleven KPIs per report date, series and hour present in both logs. Each log is scanned once."""
    in_current, in_week_ago, in_month_ago = (
        in_series(series, first_date, last_date) for series in SERIES
    )
    in_any_series = in_current | in_week_ago | in_month_ago
    hourly = join_hourly_kpis(
        feed.filter(in_any_series), messages.filter(in_any_series)
    )
    event_hour = F.col("event_hour")
    summary = hourly.select(
        _explode_report_dates("date(event_hour)"),
        event_hour,
        time_of_day(event_hour).alias("time_of_day"),
        F.hour(event_hour).alias("hour"),
        *hourly.drop("event_hour").columns,
    )
    return summary.filter(F.col("report_date").between(first_date, last_date))


def _explode_report_dates(date_expr: str) -> Column:
    """Return a generator expression that maps ``date_expr`` to each ``(report_date, series)`` pair that uses it."""
    pairs = [(date_expr, CURRENT), (f"date_add({date_expr}, 7)", WEEK_AGO)]
    # The last day of a short month is also the baseline for up to three extra days at the end of the next month.
    for extra_days in range(4):
        candidate_date = f"date_add(add_months({date_expr}, 1), {extra_days})"
        pairs.append(
            (
                f"if(add_months({candidate_date}, -1) = {date_expr}, {candidate_date}, NULL)",
                MONTH_AGO,
            )
        )
    rows = ", ".join(f"{report_date}, '{series}'" for report_date, series in pairs)
    return F.expr(f"stack({len(pairs)}, {rows}) AS (report_date, series)")


def pivot_series(summary: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Pivot the summary into ``<metric>_<series>`` columns, keeping only hours of day present in all three series."""
    pivot_cols = [
        F.max(F.when(F.col("series") == series, F.col(metric.name))).alias(
            f"{metric.name}_{series}"
        )
        for metric in metrics
        for series in SERIES
    ]
    pivoted = summary.groupBy("report_date", "hour").agg(
        *pivot_cols, F.count("*").alias("series_present")
    )
    return pivoted.filter(F.col("series_present") == len(SERIES)).drop("series_present")


def align_series_values(
    summary: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return one row per report date, metric, series and hour of day, keeping only hours present in all three series.

    Partitioning by report date (at most 72 summary rows each) lets downstream steps run without another shuffle.
    """
    hour_window = (
        Window.partitionBy("report_date")
        .orderBy("hour")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    aligned = summary.withColumn(
        "is_aligned", F.count("*").over(hour_window) == len(SERIES)
    ).filter("is_aligned")
    rows = ", ".join(
        f"'{section}', {position}, '{name}', double({name})"
        for section, position, name, _ in metrics
    )
    return aligned.selectExpr(
        "report_date",
        "series",
        "hour",
        f"stack({len(metrics)}, {rows}) AS (section, position, metric, value)",
    )


def build_chart_series(aligned: DataFrame) -> DataFrame:
    """Convert ``align_series_values`` output to chart series, numbering each series' points in hour order."""
    point = F.row_number().over(
        Window.partitionBy("report_date", "metric", "series").orderBy("hour")
    )
    return aligned.select(
        "report_date",
        "section",
        "metric",
        "series",
        "hour",
        point.alias("point"),
        "value",
    )


def compute_kpi_changes(aligned: DataFrame) -> DataFrame:
    """Compute each metric's mean and its weekly and monthly percent change from ``align_series_values`` output.

    The current mean is rounded to two decimals before it is compared; the baselines are not rounded.
    """
    keys = ["report_date", "section", "position", "metric"]
    hundredths = to_hundredths(F.col("value"))
    agg_exprs = [
        F.count_if(F.col("series") == CURRENT).cast("int").alias("aligned_hours")
    ]
    for name, series in {"current": CURRENT, **BASELINES}.items():
        value = F.when(F.col("series") == series, hundredths)
        agg_exprs += [
            F.sum(value).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_hours"),
        ]
    rounded_mean = divide_half_even(F.col("current_sum"), F.col("current_hours"))
    aggregated = (
        aligned.groupBy(*keys).agg(*agg_exprs).withColumn("rounded", rounded_mean)
    )

    means = [(F.col("rounded") / 100).alias("current_mean")]
    changes = []
    for name in BASELINES:
        total = F.col(f"{name}_sum")
        hour_count = F.col(f"{name}_hours")
        means.append(F.try_divide(total, hour_count * 100).alias(f"{name}_mean"))
        changes.append(
            percent_change(F.col("rounded") * hour_count, total).alias(f"{name}_pct")
        )
    directions = {
        f"{name}_direction": direction(F.col(f"{name}_pct")) for name in BASELINES
    }
    return aggregated.select(*keys, "aligned_hours", *means, *changes).withColumns(
        directions
    )
