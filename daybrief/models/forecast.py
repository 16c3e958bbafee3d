"""Forecast hourly active users as the product of a linear trend, a weekday factor and an hour-of-day share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import DAY, WEEK
from daybrief.functions.time import build_hour_spine, timestamp_literal
from daybrief.operators.activity import SECTIONS, union_sections, replicate_per_section
from daybrief.operators.kpis import hourly_users
from daybrief.storage.workspace import materialize

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 21


def forecast_week(feed: DataFrame, messages: DataFrame, start_date: date) -> DataFrame:
    """Return forecast, actual and prior-week user counts for every hour of the week starting on ``start_date``.

    The model is fitted on all history before ``start_date``, weighted by recency.
    """
    end_date = start_date + WEEK - DAY
    date_filter = F.col("event_date") <= end_date
    hourly_df = materialize(
        union_sections(
            hourly_users(feed.filter(date_filter)),
            hourly_users(messages.filter(date_filter)),
        )
    )
    history = _with_calendar_features(hourly_df, start_date).filter(
        (F.col("day") < 0) & (F.col("users") > 0)
    )

    hour_spine = replicate_per_section(
        build_hour_spine(feed.sparkSession, start_date - WEEK, end_date), SECTIONS
    )
    week_ago_users = F.lag("users", 7 * 24).over(
        Window.partitionBy("section").orderBy("event_hour")
    )
    horizon_df = (
        hour_spine.join(hourly_df, ["section", "event_hour"], "left")
        .fillna(0, ["users"])
        .withColumn("week_ago_users", week_ago_users)
        .filter(F.col("event_hour") >= timestamp_literal(start_date))
    )
    forecast = (
        (F.col("level") + F.col("slope") * F.col("day"))
        * F.col("factor")
        * F.col("share")
    )
    return (
        _with_calendar_features(horizon_df, start_date)
        .join(_fit_daily_model(history), ["section", "weekday"], "left")
        .join(_compute_hourly_shares(history), ["section", "hour"], "left")
        .select(
            "section",
            "event_hour",
            F.col("users").alias("actual_users"),
            "week_ago_users",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_users"),
        )
    )


def _with_calendar_features(hourly_df: DataFrame, start_date: date) -> DataFrame:
    day = F.col("event_hour").cast("date")
    return hourly_df.withColumns(
        {
            "day": F.datediff(day, F.lit(start_date)),
            "weekday": F.weekday(day),
            "hour": F.hour("event_hour"),
        }
    )


def _recency_weight() -> Column:
    """Return a nonzero decay weight, rounded up to an integer so that sums do not depend on row order."""
    return F.ceil(
        10_000 * F.pow(2, F.greatest(F.col("day") / HALF_LIFE_DAYS, F.lit(-100)))
    )


def _recency_weighted_median(value: Column) -> Column:
    return F.percentile(value, 0.5, _recency_weight())


def _fit_daily_model(history: DataFrame) -> DataFrame:
    """Fit the level, slope and weekday factor of daily user-hours. Medians make them robust to outages and campaigns."""
    total = F.col("total")
    day = F.col("day")
    adjusted = F.col("adjusted")
    by_section = Window.partitionBy("section")
    by_weekday = Window.partitionBy("section", "weekday")
    week_mean = F.avg(total).over(Window.partitionBy("section", F.floor(day / 7)))
    growth = (adjusted - F.lag(adjusted).over(by_weekday.orderBy(day))) / (
        day - F.lag(day).over(by_weekday.orderBy(day))
    )
    return (
        history.repartition("section")
        .groupBy("section", "day", "weekday")
        .agg(F.sum("users").alias("total"))
        .withColumn("relative", total / week_mean)
        .withColumn("factor", F.median("relative").over(by_weekday))
        .withColumn("adjusted", total / F.col("factor"))
        .withColumn("growth", growth)
        .withColumn(
            "slope",
            F.coalesce(
                _recency_weighted_median(F.col("growth")).over(by_section), F.lit(0.0)
            ),
        )
        .withColumn(
            "level",
            _recency_weighted_median(adjusted - F.col("slope") * day).over(by_section),
        )
        .select("section", "weekday", "level", "slope", "factor")
        .distinct()
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    hourly_totals = history.groupBy("section", "hour").agg(
        F.sum(F.col("users") * _recency_weight()).alias("total")
    )
    share = F.col("total") / F.sum("total").over(Window.partitionBy("section"))
    return hourly_totals.select("section", "hour", share.alias("share"))
