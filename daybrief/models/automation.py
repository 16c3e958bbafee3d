"""Score accounts for bot-like behaviour based on event volume, timing and contacts.

There are no labelled bots to train on. Each feature is scored against plausible human behaviour, so every
score can be explained by the feature columns in the same row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_columns
from daybrief.functions.time import event_hour
from daybrief.operators.activity import filter_valid_events, union_sections
from daybrief.operators.conversations import filter_user_to_user_messages
from daybrief.operators.kpis import aggregate_by_sender_hour

# Soft threshold midpoints: the value at which each feature scores 0.5.
EVENTS_PER_DAY = 500
HOURS_PER_DAY = 14
NEW_CONTACTS_PER_HOUR = 15

# Rayleigh statistic for minute-of-hour concentration. Fewer than 1 in 160,000 people reach this value by chance.
TIMING_REGULARITY_MIDPOINT = 12

AUTOMATION_THRESHOLD = 0.5


def score_accounts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per active user with features, three component scores and the overall ``score`` (scores in [0, 1]).

    - volume: ``events_per_day`` on active days.
    - timing: high ``hours_per_day``, or ``clockwork``, the concentration of activity at one minute of the hour.
    - contacts: ``peak_hour_receivers``, weighted by ``unanswered_share``, the share of recipients who never replied.
    """
    features_df = (
        _compute_activity_features(union_sections(feed, messages))
        .join(
            _compute_outreach_features(
                filter_user_to_user_messages(filter_valid_events(messages))
            ),
            "user_id",
            "left",
        )
        .fillna(0, ["peak_hour_receivers", "unanswered_share"])
    )
    regularity = F.col("clockwork")
    regularity_score = regularity**2 * _soft_threshold(
        F.col("active_hours") * regularity**2, TIMING_REGULARITY_MIDPOINT
    )
    component_scores = {
        "volume_score": _soft_threshold(F.col("events_per_day"), EVENTS_PER_DAY),
        "timing_score": F.greatest(
            _soft_threshold(F.col("hours_per_day"), HOURS_PER_DAY), regularity_score
        ),
        "contact_score": _soft_threshold(
            F.col("peak_hour_receivers") * F.col("unanswered_share"),
            NEW_CONTACTS_PER_HOUR,
        ),
    }
    score = 1 - math.prod(1 - F.col(name) for name in component_scores)
    return features_df.withColumns(component_scores).withColumns(
        {"score": score, "is_automated": score >= AUTOMATION_THRESHOLD}
    )


def _compute_activity_features(events: DataFrame) -> DataFrame:
    # Map each event's minute onto the unit circle. The mean vector is near zero unless events cluster at one minute.
    angle = F.minute("event_time") * (math.tau / 60)
    hourly_df = (
        filter_valid_events(events)
        .groupBy("user_id", event_hour())
        .agg(
            F.count("*").alias("events"),
            F.avg(F.cos(angle)).alias("x"),
            F.avg(F.sin(angle)).alias("y"),
        )
    )
    active_days = F.count_distinct(F.col("event_hour").cast("date"))
    return (
        hourly_df.repartition("user_id")
        .groupBy("user_id")
        .agg(
            *sum_columns("events"),
            F.count("*").alias("active_hours"),
            (F.sum("events") / active_days).alias("events_per_day"),
            (F.count("*") / active_days).alias("hours_per_day"),
            F.round(F.hypot(F.avg("x"), F.avg("y")), 6).alias("clockwork"),
        )
    )


def _compute_outreach_features(messages: DataFrame) -> DataFrame:
    peaks_df = (
        aggregate_by_sender_hour(messages)
        .groupBy("user_id")
        .agg(F.max("receivers").alias("peak_hour_receivers"))
    )
    senders = F.array_distinct(F.array(F.min("user_id"), F.max("user_id"))).alias(
        "writers"
    )
    unanswered_df = (
        messages.groupBy("low_id", "high_id")
        .agg(senders)
        .select(
            F.explode("writers").alias("user_id"),
            (F.size("writers") == 1).alias("unanswered"),
        )
        .groupBy("user_id")
        .agg((F.count_if("unanswered") / F.count("*")).alias("unanswered_share"))
    )
    return peaks_df.join(unanswered_df, "user_id")


def _soft_threshold(value: Column, midpoint: float) -> Column:
    """Map ``value`` smoothly to [0, 1], giving 0.5 at ``midpoint`` and 0.94 at twice the midpoint."""
    odds = (value / midpoint) ** 4
    return odds / (1 + odds)
