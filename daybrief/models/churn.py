"""Churn model: predict whether a recently active user will be inactive for the entire next week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.dates import DAY
from daybrief.functions.counts import sum_if
from daybrief.models.logistic import LogisticModel
from daybrief.operators.engagement import count_daily_activity

RECENT_DAYS = 14
CHURN_DAYS = 7

MODEL = LogisticModel(
    label="churned",
    numeric=(
        "days_silent",
        "log_days_silent",
        "log_days_in_7",
        "log_days_in_14",
        "log_days_in_28",
        "log_days_ever",
        "log_tenure",
        "log_feed_days",
        "log_events_per_feed_day",
        "log_messages",
    ),
)


def build_churn_examples(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one example per ``cutoff`` date and user active in the 14 days ending on that date.

    Features use only events through the end of the cutoff date; the ``churned`` label covers the following week.
    """
    days_ago = F.col("days_ago")
    daily_activity = (
        count_daily_activity(events, until=max(cutoffs) + CHURN_DAYS * DAY)
        .repartition("user_id")
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("days_ago", F.datediff("cutoff", "event_date"))
        .filter(days_ago >= -CHURN_DAYS)
    )
    in_history = days_ago >= 0
    is_recent = days_ago.between(0, RECENT_DAYS - 1)
    days_inactive = F.min(F.when(in_history, days_ago))
    feed_days = F.count_if(in_history & (F.col("feed_events") > 0))
    examples = daily_activity.groupBy("cutoff", "user_id").agg(
        F.bool_and(in_history).alias("churned"),
        days_inactive.alias("days_silent"),
        F.log1p(days_inactive).alias("log_days_silent"),
        *(
            F.log1p(F.count_if(days_ago.between(0, lookback - 1))).alias(
                f"log_days_in_{lookback}"
            )
            for lookback in (7, 14, 28)
        ),
        F.log1p(F.count_if(in_history)).alias("log_days_ever"),
        F.log1p(F.max(days_ago)).alias("log_tenure"),
        F.log1p(feed_days).alias("log_feed_days"),
        F.log1p(
            sum_if(in_history, "feed_events") / F.greatest(feed_days, F.lit(1))
        ).alias("log_events_per_feed_day"),
        F.log1p(sum_if(is_recent, "messages")).alias("log_messages"),
    )
    return examples.filter(F.col("days_silent") < RECENT_DAYS)
