"""Estimate final daily KPIs from how much late-arriving data increased them on earlier dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.dates import REPORT_DELAY
from daybrief.functions.counts import (
    count_likes,
    count_messages,
    count_views,
    sum_if,
    sum_columns,
)
from daybrief.functions.time import build_date_spine

METRICS = ("feed_users", "views", "likes", "senders", "messages")


def nowcast(
    feed: DataFrame, messages: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return the value observed at the due time, the final value and its ``estimate`` per report date and metric.

    The estimate is the observed value times the volume-weighted median growth factor of all earlier dates, using
    only data loaded before the report was due. The median is robust to outliers caused by past backlogs.
    """
    in_range = F.col("event_date") <= last_date
    increments = _compute_metric_increments(
        feed.filter(in_range), "feed_users", count_views(), count_likes()
    ).union(
        _compute_metric_increments(
            messages.filter(in_range), "senders", count_messages()
        )
    )
    event_date = F.col("event_date")
    report_date = F.col("report_date")
    first_report = F.col("first_report")
    spine = build_date_spine(feed.sparkSession, first_date, last_date).withColumn(
        "metric", F.explode(F.lit([*METRICS]))
    )
    snapshots = (
        increments.unionByName(spine, allowMissingColumns=True)
        .withColumn(
            "report_date",
            F.explode(
                F.sequence(F.greatest(event_date, F.lit(first_date)), F.lit(last_date))
            ),
        )
        .groupBy("report_date", "metric", event_date)
        .agg(
            sum_if(first_report <= event_date, "added").alias("seen"),
            sum_if(first_report <= report_date, "added").alias("known"),
            F.sum("added").alias("final"),
        )
    )
    median_growth = F.percentile(
        F.when(event_date < report_date, F.try_divide("known", "seen")),
        0.5,
        F.col("seen"),
    )
    observed = sum_if(event_date == report_date, "seen")
    return snapshots.groupBy("report_date", "metric").agg(
        observed.alias("seen_value"),
        sum_if(event_date == report_date, "final").alias("final_value"),
        (observed * F.greatest(median_growth, F.lit(1.0))).alias("estimate"),
    )


def _compute_metric_increments(
    events: DataFrame, user_metric: str, *count_exprs: Column
) -> DataFrame:
    """Return each metric's increment (``added``) per event date and ``first_report``, the first report to include it.

    For the distinct count ``user_metric``, each user is counted once per date, at their earliest-loaded event.
    """
    first_report = F.date_add(
        (F.col("loaded_at") - F.lit(REPORT_DELAY)).cast("date"), 1
    ).alias("first_report")
    per_user = events.groupBy("event_date", "user_id", first_report).agg(*count_exprs)
    earliest_report = F.min("first_report").over(
        Window.partitionBy("event_date", "user_id")
    )
    is_first_arrival = F.col("user_id").isNotNull() & (
        F.col("first_report") == earliest_report
    )
    increments = per_user.withColumn(user_metric, is_first_arrival.cast("bigint")).drop(
        "user_id"
    )
    metric_cols = increments.columns[2:]
    daily = increments.groupBy("event_date", "first_report").agg(
        *sum_columns(*metric_cols)
    )
    return daily.unpivot(["event_date", "first_report"], metric_cols, "metric", "added")
