"""New-user conversion funnels from feed views to likes and messages."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.counts import LIKE, VIEW, is_action, sum_if
from daybrief.functions.text import segment_label
from daybrief.functions.time import interval_literal, seconds_between, week_start
from daybrief.operators.activity import first_seen
from daybrief.operators.histograms import value_at, with_cumulative_counts
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

ACTIVATION_DAYS = 7


def compute_messenger_adoption(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarize the lag between users' first feed activity and first sent message, per feed cohort."""
    first_sent = first_seen(messages).withColumnRenamed("cohort_date", "first_sent")
    lag_counts = (
        first_seen(feed)
        .join(first_sent, "user_id", "left")
        .groupBy("cohort_date", F.datediff("first_sent", "cohort_date").alias("value"))
        .agg(F.count("*").alias("users"))
    )
    lag_days = F.col("value")
    median_rank = (F.col("total") + 1) / 2
    histogram = lag_counts.withColumn("weight", F.when(lag_days > 0, F.col("users")))
    return (
        with_cumulative_counts(histogram, ["cohort_date"])
        .groupBy("cohort_date")
        .agg(
            F.sum("users").alias("cohort_size"),
            sum_if(lag_days < 0, "users").alias("sent_before"),
            sum_if(lag_days == 0, "users").alias("sent_same_day"),
            sum_if(lag_days > 0, "users").alias("sent_later"),
            sum_if(lag_days.isNull(), "users").alias("never_sent"),
            (
                (value_at(F.floor(median_rank)) + value_at(F.ceil(median_rank))) / 2
            ).alias("median_lag_days"),
        )
    )


def build_activation_funnel(
    users: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    first_signup: date,
    last_signup: date,
) -> DataFrame:
    """Count new accounts that view, then like, then send a message in their first week, by sign-up week and channel."""
    steps = {
        "viewed": feed.filter(is_action(VIEW)),
        "liked": feed.filter(is_action(LIKE)),
        "messaged": messages.filter(F.col("receiver_id").isNotNull()),
    }
    in_date_range = F.col("event_date").between(
        first_signup, F.date_add(F.lit(last_signup), ACTIVATION_DAYS)
    )
    accounts = users.filter(
        F.col("registered_at").cast("date").between(first_signup, last_signup)
    ).select(
        "user_id",
        "registered_at",
        segment_label("channel"),
        F.col("registered_at").alias("reached_at"),
    )
    accounts_by_step = {"registered": accounts}
    for step, events in steps.items():
        accounts = accounts_by_step[step] = materialize(
            _apply_funnel_step(accounts, events.filter(in_date_range))
        )

    funnel = reduce(
        DataFrame.unionByName,
        (df.withColumn("step", F.lit(step)) for step, df in accounts_by_step.items()),
    )
    hours_since_signup = (
        seconds_between(F.col("registered_at"), F.col("reached_at")).cast("double")
        / 3600
    )
    return funnel.groupBy(
        week_start(F.col("registered_at").cast("date")).alias("signup_week"), "channel"
    ).agg(
        *(F.count_if(F.col("step") == step).alias(step) for step in accounts_by_step),
        F.avg(F.when(F.col("step") == "messaged", hours_since_signup)).alias(
            "mean_hours"
        ),
    )


def _apply_funnel_step(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Advance ``reached_at`` to the earliest first-week event at or after it, dropping accounts without one."""
    event_time = F.col("event_time")
    deadline = F.col("registered_at") + interval_literal(days=ACTIVATION_DAYS)
    return (
        lookup_join(events.select("user_id", "event_time"), accounts, "user_id")
        .filter((event_time >= F.col("reached_at")) & (event_time < deadline))
        .groupBy("user_id", "registered_at", "channel")
        .agg(F.min(event_time).alias("reached_at"))
    )
