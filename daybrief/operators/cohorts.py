"""Retention of recent daily cohorts for the report: user counts, retention matrix and heatmap cells.

``keys`` are additional grouping columns, such as ``section`` when both logs are processed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import get_due_time, window_start
from daybrief.functions.ratios import rounded_share
from daybrief.functions.text import format_percent
from daybrief.functions.time import timestamp_literal
from daybrief.operators.activity import filter_valid_events, cohort_user_days

COHORT_DAYS = 7
_MASK_DAYS = 64


def recent_cohorts(
    events: DataFrame,
    report_date: date,
    run_time: datetime | None = None,
    cohort_days: int = COHORT_DAYS,
) -> DataFrame:
    """Count active users per cohort date and activity date for the ``cohort_days`` cohorts ending on the report date.

    Only events before ``run_time`` (default: the report's due time) are included. Cohort dates use the full
    history, so returning users are never counted as new. The log is scanned once and shuffled as one row per user,
    holding their first-seen date and an activity bitmask with one bit per day of the window.
    """
    run_time = run_time or get_due_time(report_date)
    first_cohort = window_start(report_date, cohort_days)
    last_offset = max((run_time.date() - first_cohort).days, 0)
    offset = F.col("offset")
    masks = (
        F.bit_or(
            F.when(
                offset.between(start, start + _MASK_DAYS - 1),
                F.expr(f"shiftleft(1L, offset - {start})"),
            )
        )
        for start in range(0, last_offset + 1, _MASK_DAYS)
    )
    user_masks = (
        filter_valid_events(events, until=run_time.date())
        .filter(F.col("event_time") < timestamp_literal(run_time))
        .withColumn("offset", F.datediff("event_date", F.lit(first_cohort)))
        .groupBy("user_id")
        .agg(
            F.date_add(F.lit(first_cohort), F.min(offset)).alias("cohort_date"),
            F.array(*masks).alias("masks"),
        )
    )
    user_days = (
        user_masks.filter(F.col("cohort_date").between(first_cohort, report_date))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(last_offset))))
        .filter(
            F.bit_get(
                F.get("masks", (offset / _MASK_DAYS).cast("int")), offset % _MASK_DAYS
            )
            == 1
        )
        .withColumn("activity_date", F.date_add(F.lit(first_cohort), offset))
    )
    return count_cohort_users(user_days)


def build_incremental_cohort_input(
    events: DataFrame,
    first_seen: DataFrame,
    report_date: date,
    cohort_days: int = COHORT_DAYS,
) -> DataFrame:
    """Build input for ``recent_cohorts`` from the window's events and each user's stored ``first_date``.

    History before the window is replaced by one synthetic event per existing user, which avoids a full scan. The
    stored dates therefore only need to be complete up to the start of the window.
    """
    first_cohort = window_start(report_date, cohort_days)
    first_date = F.col("first_date")
    existing_users = first_seen.filter(first_date < first_cohort)
    window_events = events.filter(F.col("event_date") >= first_cohort).select(
        "user_id", "event_date", "event_time"
    )
    return window_events.union(
        existing_users.select("user_id", first_date, first_date.cast("timestamp_ntz"))
    )


def all_cohorts(events: DataFrame) -> DataFrame:
    """Count active users per cohort date and activity date over the full history."""
    return count_cohort_users(cohort_user_days(events))


def count_cohort_users(user_days: DataFrame) -> DataFrame:
    """Count users per ``cohort_date`` and ``activity_date``. Expects one row per user and active day."""
    period = F.datediff("activity_date", "cohort_date").alias("period")
    return user_days.groupBy("cohort_date", "activity_date").agg(
        period, F.count("*").alias("users")
    )


def with_retention(cohorts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``cohort_size`` (users in period 0) and ``retention`` (users as a share of the cohort size)."""
    size = F.max(F.when(F.col("period") == 0, F.col("users"))).over(
        Window.partitionBy(*keys, "cohort_date")
    )
    return cohorts.withColumn("cohort_size", size).withColumn(
        "retention", rounded_share("users", "cohort_size")
    )


def pivot_periods(
    cohorts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    last_period: int = COHORT_DAYS,
) -> DataFrame:
    """Group by ``keys`` and pivot ``value_col`` into ``day_0`` to ``day_<last_period>``. Missing periods are null."""
    day_cols = (
        F.expr(f"max(if(period = {day}, `{value_col}`, NULL)) AS day_{day}")
        for day in range(last_period + 1)
    )
    return cohorts.groupBy(*keys).agg(*day_cols)


def build_retention_matrix(
    cohorts: DataFrame, last_period: int = COHORT_DAYS, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cohort with its size and its retention rate for each period."""
    return pivot_periods(
        with_retention(cohorts, keys),
        [*keys, "cohort_date", "cohort_size"],
        "retention",
        last_period,
    )


def build_heatmap_cells(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot a retention matrix into cells with a label and a shade, min-max scaled to [0, 1] within each period."""
    day_values = F.array(
        *(column for column in matrix.columns if column.startswith("day_"))
    )
    cells = matrix.select(
        *keys, "cohort_date", F.posexplode(day_values).alias("period", "retention")
    )
    rate = F.col("retention")
    period_window = Window.partitionBy(*keys, "period")
    min_rate = F.min(rate).over(period_window)
    max_rate = F.max(rate).over(period_window)
    shade = F.when(
        rate.isNotNull(),
        F.coalesce(F.try_divide(rate - min_rate, max_rate - min_rate), F.lit(0.0)),
    )
    return cells.withColumns({"label": format_percent(rate), "shade": shade})
