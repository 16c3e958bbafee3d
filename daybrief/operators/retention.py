"""Retention beyond the report's seven-day window: weekly cohorts, pooled curves and decay fits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import start_of_week
from daybrief.functions.counts import sum_if
from daybrief.functions.ratios import rounded_share
from daybrief.operators.activity import active_days, with_cohort
from daybrief.operators.audience import get_active_weeks
from daybrief.operators.cohorts import all_cohorts
from daybrief.operators.segments import with_segments

MIN_FIT_POINTS = 3


def compute_weekly_retention(events: DataFrame, last_date: date) -> DataFrame:
    """Compute each weekly cohort's retention for every week up to ``last_date``, per section and app-wide."""
    first_week = F.min("week_start").over(Window.partitionBy("section", "user_id"))
    cohort_counts = (
        get_active_weeks(events, last_date)
        .withColumn("cohort_week", first_week)
        .groupBy("section", "cohort_week", "week_start")
        .agg(F.count("*").alias("users"))
    )
    users_by_week = F.map_from_entries(F.collect_list(F.struct("week_start", "users")))
    elapsed_weeks = (
        F.datediff(F.lit(start_of_week(last_date)), "cohort_week") / 7
    ).cast("int")
    cohort_periods = (
        cohort_counts.groupBy("section", "cohort_week")
        .agg(users_by_week.alias("by_week"))
        .withColumn("period", F.explode(F.sequence(F.lit(0), elapsed_weeks)))
    )
    week_start = F.date_add("cohort_week", F.col("period") * 7)
    return cohort_periods.select(
        "section",
        "cohort_week",
        "period",
        F.try_element_at("by_week", "cohort_week").alias("cohort_size"),
        F.coalesce(F.try_element_at("by_week", week_start), F.lit(0)).alias("users"),
    ).withColumn("retention", rounded_share("users", "cohort_size"))


def compute_pooled_retention_curve(
    events: DataFrame, users: DataFrame, segment: str, last_date: date, max_period: int
) -> DataFrame:
    """Compute day-N and rolling retention per segment, over users first seen at least N days before ``last_date``."""
    last_active_period = F.max("period").over(Window.partitionBy("user_id"))
    user_days = with_cohort(
        active_days(events.filter(F.col("event_date") <= last_date))
    )
    # Only the day-0 row carries a user's last observed and last active periods, so each user is counted once.
    is_first_day = F.col("period") == 0
    period_cap = F.lit(max_period)
    observations = (
        with_segments(user_days, users, segment)
        .select(
            segment,
            F.col("period").alias("active_on"),
            F.when(
                is_first_day,
                F.least(F.datediff(F.lit(last_date), "cohort_date"), period_cap),
            ).alias("observed_until"),
            F.when(is_first_day, F.least(last_active_period, period_cap)).alias(
                "lasted_until"
            ),
        )
        .filter(F.col("active_on") <= max_period)
        .groupBy(segment, "active_on", "observed_until", "lasted_until")
        .agg(F.count("*").alias("users"))
    )
    period = F.col("period")
    curve = (
        observations.withColumn(
            "period",
            F.explode(
                F.sequence("active_on", F.coalesce("observed_until", "active_on"))
            ),
        )
        .groupBy(segment, "period")
        .agg(
            sum_if(period <= F.col("observed_until"), "users").alias("eligible_users"),
            sum_if(period == F.col("active_on"), "users").alias("active_users"),
            sum_if(period <= F.col("lasted_until"), "users").alias("surviving_users"),
        )
    )
    return curve.withColumns(
        {
            "retention": F.col("active_users") / F.col("eligible_users"),
            "rolling_retention": F.col("surviving_users") / F.col("eligible_users"),
        }
    )


def decay_fit(events: DataFrame, last_date: date) -> DataFrame:
    """Fit the power law ``retention = day_1 * N**b`` to each daily cohort using log-log least squares."""
    cohort_counts = all_cohorts(events.filter(F.col("event_date") <= last_date))
    after_first_day = F.col("period") > 0
    log_users = F.ln("users")
    log_period = F.ln(F.when(after_first_day, F.col("period")))
    fits = cohort_counts.groupBy("cohort_date").agg(
        sum_if(~after_first_day, "users").alias("cohort_size"),
        F.count_if(after_first_day).cast("int").alias("points"),
        F.regr_intercept(log_users, log_period).alias("intercept"),
        F.regr_slope(log_users, log_period).alias("exponent"),
    )
    day_1_retention = F.exp("intercept") / F.col("cohort_size")
    return fits.filter(F.col("points") >= MIN_FIT_POINTS).select(
        "cohort_date",
        "cohort_size",
        "points",
        day_1_retention.alias("day_1"),
        F.pow(2.0, "exponent").alias("doubling_factor"),
        (day_1_retention * F.pow(90.0, "exponent")).alias("day_90"),
    )
