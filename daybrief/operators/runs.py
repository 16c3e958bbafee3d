"""Reconcile scheduler runs with the event logs: missed report dates and the data visible to each attempt."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_if, sum_columns
from daybrief.functions.time import (
    build_date_spine,
    subtract_month_col,
    report_date_col,
    subtract_week_col,
)
from daybrief.operators.activity import SECTIONS, replicate_per_section
from daybrief.operators.kpis import compute_daily_feed_kpis
from daybrief.operators.skew import lookup_join

SUCCESS = "success"


def get_started_runs(runs: DataFrame) -> DataFrame:
    """Return the attempts that started, with the report date and the two baseline dates each one read."""
    report_date = report_date_col(F.col("started_at"))
    return runs.filter(F.col("started_at").isNotNull()).withColumns(
        {
            "report_date": report_date,
            "week_ago_date": subtract_week_col(report_date),
            "month_ago_date": subtract_month_col(report_date),
        }
    )


def find_missed_dates(
    runs: DataFrame, feed: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return the report dates in a range that have no successful run, with their daily feed KPIs."""
    attempts = get_started_runs(runs).select(
        F.col("report_date").alias("event_date"), "run_id", "outcome"
    )
    missed_dates = (
        attempts.filter(F.col("event_date").between(first_date, last_date))
        .unionByName(
            build_date_spine(runs.sparkSession, first_date, last_date),
            allowMissingColumns=True,
        )
        .groupBy("event_date")
        .agg(
            F.count("run_id").alias("attempts"),
            F.count_if(F.col("outcome") == SUCCESS).alias("successes"),
        )
        .filter(F.col("successes") == 0)
        .drop("successes")
    )
    # There is at most one row per date in the range, so the broadcast size is bounded.
    daily_kpis = compute_daily_feed_kpis(
        feed.join(F.broadcast(missed_dates), "event_date", "semi"),
        first_date,
        last_date,
    )
    missed_kpis = missed_dates.join(daily_kpis, "event_date", "left").fillna(
        0, ["dau", "views", "likes"]
    )
    return missed_kpis.withColumnRenamed("event_date", "report_date")


def build_run_snapshots(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Count the report date's rows and users per attempt and section, both as of the attempt's start and now."""
    attempts = get_started_runs(runs)
    is_visible = F.col("visible_at") <= F.col("started_at")
    return (
        replicate_per_section(attempts, SECTIONS)
        .join(
            _count_arrivals_by_attempt(events, attempts),
            ["section", "report_date"],
            "left",
        )
        .groupBy("run_id", "section", "report_date", "week_ago_date", "month_ago_date")
        .agg(
            sum_if(is_visible, "rows").alias("rows_seen"),
            sum_if(is_visible, "new_users").alias("users_seen"),
            sum_if(F.lit(True), "rows").alias("rows_final"),
            sum_if(F.lit(True), "new_users").alias("users_final"),
        )
    )


def _count_arrivals_by_attempt(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count rows and new users by the first attempt that could read them; ``visible_at`` is null if none could."""
    start_or_null = F.explode(F.array("started_at", F.lit(None))).alias("visible_at")
    start_times = attempts.select("report_date", start_or_null).distinct()
    sort_order = F.col("visible_at").asc_nulls_last()
    intervals = start_times.withColumn(
        "after",
        F.lag("visible_at").over(Window.partitionBy("report_date").orderBy(sort_order)),
    )

    loaded_at = F.col("loaded_at")
    unbounded = F.lit(True)
    in_interval = F.coalesce(loaded_at > F.col("after"), unbounded) & F.coalesce(
        loaded_at <= F.col("visible_at"), unbounded
    )
    arrivals = events.select(
        "section", F.col("event_date").alias("report_date"), "user_id", "loaded_at"
    )
    user_row_number = F.row_number().over(
        Window.partitionBy("section", "report_date", "user_id").orderBy(sort_order)
    )
    return (
        lookup_join(arrivals, intervals, "report_date")
        .filter(in_interval)
        .groupBy("section", "report_date", "user_id", "visible_at")
        .agg(F.count("*").alias("rows"))
        .withColumn("is_new", F.col("user_id").isNotNull() & (user_row_number == 1))
        .groupBy("section", "report_date", "visible_at")
        .agg(*sum_columns("rows"), F.count_if("is_new").alias("new_users"))
    )
