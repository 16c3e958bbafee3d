"""Predict whether a new feed user returns within a week from their first-day features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import count_likes, count_messages, sum_if
from daybrief.models.logistic import LogisticModel
from daybrief.operators.activity import FEED, filter_valid_events
from daybrief.operators.segments import with_segments

RETURN_DAYS = 7

MODEL = LogisticModel(
    label="returned",
    numeric=(
        "log_feed_events",
        "like_share",
        "log_hours",
        "log_messages",
        "log_account_days",
        "is_new_account",
    ),
    categorical=("os", "channel"),
)


def build_first_day_examples(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per feed user with ``cohort_date``, features as of that day's end and the ``returned`` label."""
    in_feed = F.col("section") == FEED
    period = F.col("period")
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("event_time"))
    cohort_date = F.min(F.when(F.col("feed_events") > 0, F.col("event_date"))).over(
        Window.partitionBy("user_id")
    )
    user_days = (
        filter_valid_events(events)
        .groupBy("user_id", "event_date")
        .agg(
            F.count_if(in_feed).alias("feed_events"),
            count_likes(),
            count_messages(),
            F.bit_count(F.bit_or(F.when(in_feed, hour_bit))).alias("hours"),
        )
        .withColumn("cohort_date", cohort_date)
        .withColumn("period", F.datediff("event_date", "cohort_date"))
        .filter(period <= RETURN_DAYS)
    )
    examples = user_days.groupBy("user_id", "cohort_date").agg(
        (sum_if(period > 0, "feed_events") > 0).alias("returned"),
        F.ln(sum_if(period == 0, "feed_events")).alias("log_feed_events"),
        (sum_if(period == 0, "likes") / sum_if(period == 0, "feed_events")).alias(
            "like_share"
        ),
        F.ln(sum_if(period == 0, "hours")).alias("log_hours"),
        F.log1p(sum_if(period <= 0, "messages")).alias("log_messages"),
    )
    account_age_days = F.datediff("cohort_date", F.col("registered_at").cast("date"))
    return (
        with_segments(examples, users, *MODEL.categorical)
        .join(users.select("user_id", "registered_at"), "user_id", "left")
        .withColumn("log_account_days", F.log1p(F.greatest(account_age_days, F.lit(0))))
        .withColumn("is_new_account", (account_age_days <= 0).eqNullSafe(True))
        .drop("registered_at")
    )
