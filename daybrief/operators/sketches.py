"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, never events or user ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.dates import window_start
from daybrief.functions.time import event_hour, build_date_spine, seconds_between
from daybrief.operators.activity import (
    APP,
    AUDIENCES,
    filter_valid_events,
    replicate_per_section,
)
from daybrief.operators.audience import ACTIVE_USER_WINDOWS
from daybrief.storage.workspace import materialize

# 2**14 registers or entries give a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# Tracking this many accounts bounds each count's error to 0.035% of all rows. A 0.15% threshold therefore finds
# every account with at least 0.2% of rows and none below 0.1%, so at most 1,000 accounts can qualify.
TRACKED_ACCOUNTS = 10_000
HEAVY_HITTER_SHARE = 0.0015
MAX_HEAVY_HITTERS = 1000

# Two-stage aggregation: per-task sketches are merged into this many buckets before the final merge.
MERGE_BUCKETS = 256


def hourly_users(events: DataFrame) -> DataFrame:
    """Compute the exact event count and approximate distinct user count per hour."""
    users_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return events.groupBy(event_hour()).agg(
        F.count("*").alias("events"), users_estimate.alias("users_estimate")
    )


def daily_user_sketches(events: DataFrame, first_date: date | None = None) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of at most 17 kB per date, starting from ``first_date`` if given."""
    filtered_events = (
        events.filter(F.col("event_date") >= first_date) if first_date else events
    )
    return (
        filter_valid_events(filtered_events)
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_rolling_active_users(
    sketches: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Estimate DAU, WAU and MAU for a date range using only the output of ``daily_user_sketches``."""
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    event_date = F.col("event_date")
    exploded_sketches = (
        sketches.filter(
            event_date.between(window_start(first_date, max_window_days), last_date)
        )
        .withColumn("section", F.explode(F.array("section", F.lit(APP))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max_window_days - 1))))
        .withColumn("event_date", F.date_add(event_date, "age"))
        .filter(event_date.between(first_date, last_date))
    )
    estimate_exprs = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        ).alias(f"{name}_estimate")
        for name, days in ACTIVE_USER_WINDOWS.items()
    )
    date_spine = replicate_per_section(
        build_date_spine(sketches.sparkSession, first_date, last_date), AUDIENCES
    )
    estimates = exploded_sketches.groupBy("section", "event_date").agg(*estimate_exprs)
    return date_spine.join(estimates, ["section", "event_date"], "left").fillna(0)


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the user overlap between every pair of dates by intersecting daily theta sketches.

    The number of pairs depends only on the number of dates. The small sketch table is repartitioned across all cores
    before it is exploded into pairs.
    """
    sketch = F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    daily_sketches = materialize(
        filter_valid_events(events).groupBy("event_date").agg(sketch)
    )
    dates = daily_sketches.agg(F.collect_list("event_date")).scalar()
    pairs = (
        daily_sketches.toDF("first_date", "first_sketch")
        .repartition(events.sparkSession.sparkContext.defaultParallelism, "first_date")
        .withColumn("later_date", F.explode(dates))
        .filter(F.col("first_date") < F.col("later_date"))
        .join(daily_sketches.toDF("later_date", "later_sketch"), "later_date")
    )
    return pairs.select(
        "first_date",
        "later_date",
        F.datediff("later_date", "first_date").alias("days_apart"),
        F.theta_sketch_estimate(
            F.theta_intersection("first_sketch", "later_sketch")
        ).alias("shared_estimate"),
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of ingestion delay in seconds, per event date."""
    delay = seconds_between(F.col("event_time"), F.col("loaded_at")).cast("double")
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(F.col("event_date").isNotNull())
        .withColumn("delay", delay)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def find_heavy_hitters(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find accounts with a large share of feed events, sent messages or received messages, in a single pass."""
    roles = F.create_map(F.lit("sender"), "user_id", F.lit("receiver"), "receiver_id")
    role_events = feed.select(F.lit("feed_user").alias("role"), "user_id").unionByName(
        messages.select(F.explode(roles).alias("role", "user_id"))
    )
    partial_sketches = (
        role_events.filter(F.col("user_id").isNotNull())
        .withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("role", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("user_id"), F.lit(TRACKED_ACCOUNTS)
            ).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("role").agg(
        F.sum("rows").alias("role_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(TRACKED_ACCOUNTS)
        ).alias("sketch"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(MAX_HEAVY_HITTERS)
    )
    accounts = merged_sketches.select(
        "role", F.inline(top_k).alias("user_id", "rows_estimate"), "role_rows"
    )
    return accounts.filter(
        F.col("rows_estimate") >= F.col("role_rows") * HEAVY_HITTER_SHARE
    )
