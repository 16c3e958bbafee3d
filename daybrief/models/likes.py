"""Predict whether a user will like a viewed post, based on the historical like rates of the user and the post."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.dates import DAY
from daybrief.functions.counts import LIKE, VIEW, is_action
from daybrief.functions.text import UNKNOWN, segment_label
from daybrief.functions.time import seconds_between, timestamp_literal
from daybrief.models.logistic import LogisticModel
from daybrief.operators.content import deduplicate_posts, filter_views_and_likes
from daybrief.operators.skew import lookup_joins
from daybrief.storage.workspace import materialize

# Pseudocounts, in views, for smoothing user and post like rates towards the overall rate.
USER_PRIOR_VIEWS = 10
POST_PRIOR_VIEWS = 50

MODEL = LogisticModel(
    label="liked",
    numeric=("user_lift", "post_lift", "log_post_hours"),
    categorical=("topic", "os", "channel", "exp_group", "newcomer_group"),
)


def build_viewed_pairs(feed: DataFrame) -> DataFrame:
    """Return one row per user and viewed post, with ``first_view`` and nullable ``first_like`` timestamps."""
    event_time = F.col("event_time")
    pairs = (
        filter_views_and_likes(feed)
        .groupBy("user_id", "post_id")
        .agg(
            *(
                F.min(F.when(is_action(action), event_time)).alias(f"first_{action}")
                for action in (VIEW, LIKE)
            )
        )
    )
    return pairs.filter(F.col("first_view").isNotNull())


def snapshot_pairs_before(pairs: DataFrame, cutoff_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the ``build_viewed_pairs`` output as of the start of ``cutoff_date``."""
    first_like = F.col("first_like")
    cutoff = timestamp_literal(cutoff_date)
    return pairs.filter(F.col("first_view") < cutoff).withColumn(
        "first_like", F.when(first_like < cutoff, first_like)
    )


def build_view_examples(
    pairs: DataFrame,
    users: DataFrame,
    posts: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build examples from the stored ``build_viewed_pairs`` rows first viewed within the date range.

    Each has a ``liked`` label, and its like-rate features use only history before ``start_date``.
    """
    history = snapshot_pairs_before(pairs, start_date)
    overall_rate = history.agg(
        (F.count("first_like") + 1) / (F.count("*") + 2)
    ).first()[0]
    user_lift = history.groupBy("user_id").agg(
        _log_odds_lift(overall_rate, USER_PRIOR_VIEWS).alias("user_lift")
    )
    post_lift = history.groupBy("post_id").agg(
        _log_odds_lift(overall_rate, POST_PRIOR_VIEWS).alias("post_lift")
    )
    accounts = users.select(
        "user_id", "os", "channel", F.col("exp_group").cast("string")
    )
    lookup_tables = {
        "user_id": materialize(accounts.join(user_lift, "user_id", "full")),
        "post_id": materialize(
            deduplicate_posts(posts).join(post_lift, "post_id", "full")
        ),
    }

    first_view = F.col("first_view")
    views = pairs.filter(
        (first_view >= timestamp_literal(start_date))
        & (first_view < timestamp_literal(end_date + DAY))
    )
    post_age_hours = (
        seconds_between(F.col("published_at"), first_view).cast("double") / 3600
    )
    return lookup_joins(views, lookup_tables, "left").select(
        "user_id",
        "post_id",
        F.col("first_like").isNotNull().alias("liked"),
        F.zeroifnull("user_lift").alias("user_lift"),
        F.zeroifnull("post_lift").alias("post_lift"),
        F.log1p(F.greatest(post_age_hours, F.lit(0.0))).alias("log_post_hours"),
        F.coalesce("topic", F.lit(UNKNOWN)).alias("topic"),
        *map(segment_label, ("os", "channel", "exp_group")),
        # A user's history already reflects their experiment group, so the group is far more predictive for cold-start users.
        F.when(F.col("user_lift").isNull(), segment_label("exp_group"))
        .otherwise("none")
        .alias("newcomer_group"),
    )


def _log_odds_lift(overall_rate: float, prior_views: int) -> Column:
    """Return the log odds ratio of a group's smoothed like rate to the overall rate."""
    smoothed_rate = (F.count("first_like") + prior_views * overall_rate) / (
        F.count("*") + prior_views
    )
    return F.ln(smoothed_rate / (1 - smoothed_rate) * (1 - overall_rate) / overall_rate)
