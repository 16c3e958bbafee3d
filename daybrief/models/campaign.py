"""Estimate a sign-up campaign's lift in acquisition and retention relative to the pre-campaign trend."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import DAY, dates_between
from daybrief.functions.counts import sum_if
from daybrief.functions.text import segment_label
from daybrief.operators.activity import active_days
from daybrief.operators.segments import DIMENSIONS, explode_dimensions
from daybrief.storage.workspace import materialize

# Half-life of the exponential decay used to weight baseline days.
HALF_LIFE_DAYS = 10

_SIGNED_UP = "signed_up"


def estimate_campaign_effect(
    events: DataFrame,
    users: DataFrame,
    start_date: date,
    end_date: date,
    report_date: date,
) -> DataFrame:
    """Estimate the incremental users from the campaign's sign-up dates, per segment and outcome.

    The outcomes are ``signed_up`` and ``active_week_N`` (active in either log in the N-th week after sign-up), for
    every week that all campaign users have completed by the report date. Each baseline is a recency-weighted linear
    regression over all pre-campaign sign-up dates for which the outcome was observed. ``extra_low`` and ``extra_high``
    bound the 95% prediction interval, and are null if there are too few such dates. Effects on users who signed up
    outside the campaign are not measured.
    """
    campaign_days = len(dates_between(start_date, end_date))
    num_weeks = len(dates_between(end_date, report_date)) // 7
    user_days = materialize(
        active_days(
            events.filter(F.col("event_date") <= end_date + 7 * num_weeks * DAY)
        )
    )
    daily_outcomes = materialize(
        _compute_daily_outcomes(user_days, users, end_date, num_weeks)
    )
    baseline_days = materialize(
        _weight_baseline_days(daily_outcomes, user_days, start_date)
    )

    # Day offsets are centred on the baseline's weighted mean, so days without users contribute nothing to the sums.
    weight = F.col("weight")
    day = F.col("day")
    count = F.col("users").cast("double")
    baseline_stats = baseline_days.groupBy("in_logs").agg(
        F.sum(weight * day * day).alias("spread"),
        (1 / F.sum(weight * weight)).alias("effective_days"),
        (F.max("campaign_start") + (campaign_days - 1) / 2).alias("campaign_middle"),
    )
    regression_stats = (
        daily_outcomes.join(baseline_days, ["in_logs", "signup_date"], "left")
        .filter(weight.isNotNull() | (F.col("signup_date") >= start_date))
        .groupBy("dimension", "segment", "outcome", "in_logs")
        .agg(
            sum_if(F.col("signup_date") >= start_date, "users").alias("actual_users"),
            F.zeroifnull(F.sum(weight * count)).alias("mean"),
            F.zeroifnull(F.sum(weight * day * count)).alias("moment"),
            F.zeroifnull(F.sum(weight * count * count)).alias("squares"),
        )
        .join(baseline_stats, "in_logs", "left")
    )

    mean, day_variance, midpoint, effective_days = map(
        F.col, ("mean", "spread", "campaign_middle", "effective_days")
    )
    slope = F.zeroifnull(F.try_divide("moment", day_variance))
    dof = F.when(effective_days >= 4, effective_days - 2)
    baseline = F.greatest((mean + slope * midpoint) * campaign_days, F.lit(0.0))
    residual_variance = (
        F.greatest(F.col("squares") - mean**2 - day_variance * slope**2, F.lit(0.0))
        * effective_days
        / dof
    )
    variance_factor = (
        campaign_days
        + campaign_days**2
        * (1 + F.try_divide(midpoint**2, day_variance))
        / effective_days
    )
    margin = _t_quantile(dof) * F.sqrt(residual_variance * variance_factor)
    incremental_users = F.col("actual_users") - baseline
    return regression_stats.select(
        "dimension",
        "segment",
        "outcome",
        "actual_users",
        baseline.alias("baseline_users"),
        incremental_users.alias("extra_users"),
        (incremental_users - margin).alias("extra_low"),
        (incremental_users + margin).alias("extra_high"),
        F.try_divide(incremental_users * 100, baseline).alias("lift_pct"),
    )


def _t_quantile(dof: Column) -> Column:
    """Approximate the 97.5th percentile of Student's t with a truncated expansion around the normal quantile."""
    z = NormalDist().inv_cdf(0.975)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def _weight_baseline_days(
    daily_outcomes: DataFrame, user_days: DataFrame, start_date: date
) -> DataFrame:
    """Return the observed pre-campaign days with recency weights that sum to 1.

    A day is observed if it appears in the logs. For the sign-up outcome, any day with a sign-up also counts.
    """
    logged_days = user_days.selectExpr(
        "event_date AS signup_date", "explode(array(true, false)) AS in_logs"
    )
    observed_days = logged_days.union(
        daily_outcomes.selectExpr("signup_date", "false")
    ).distinct()
    offset = F.datediff("signup_date", F.lit(start_date))
    weight = F.col("weight")
    decay = F.pow(2, F.greatest(offset / HALF_LIFE_DAYS, F.lit(-1000)))
    baseline_window = Window.partitionBy("in_logs")
    weighted_days = observed_days.filter(offset < 0).withColumn(
        "weight", decay / F.sum(decay).over(baseline_window)
    )
    centred_days = weighted_days.withColumn(
        "campaign_start", -F.sum(weight * offset).over(baseline_window)
    )
    return centred_days.withColumn("day", offset + F.col("campaign_start"))


def _compute_daily_outcomes(
    user_days: DataFrame, users: DataFrame, end_date: date, num_weeks: int
) -> DataFrame:
    signup_date = F.col("registered_at").cast("date")
    accounts = users.filter(signup_date <= end_date).select(
        "user_id", signup_date.alias("signup_date"), *map(segment_label, DIMENSIONS)
    )
    week = F.floor(F.datediff("event_date", "signup_date") / 7) + 1
    active_weeks = (
        accounts.join(user_days, "user_id")
        .filter(week.between(1, num_weeks))
        .select(
            *accounts.columns,
            F.concat(F.lit("active_week_"), week.cast("string")).alias("outcome"),
        )
        .distinct()
    )
    return (
        accounts.withColumn("outcome", F.lit(_SIGNED_UP))
        .unionByName(active_weeks)
        .withColumn("app", F.lit("all"))
        .select("signup_date", "outcome", explode_dimensions("app", *DIMENSIONS))
        .groupBy("dimension", "segment", "outcome", "signup_date")
        .agg(F.count("*").alias("users"))
        .withColumn("in_logs", F.col("outcome") != _SIGNED_UP)
    )
