"""Post and topic performance metrics, and like-to-view attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import LIKE, VIEW, count_likes, count_views, is_action
from daybrief.functions.ratios import ctr
from daybrief.functions.text import UNKNOWN
from daybrief.functions.time import (
    interval_literal,
    seconds_between,
    tumbling_window_start,
)
from daybrief.operators.activity import filter_valid_events
from daybrief.operators.kpis import count_user_actions
from daybrief.operators.skew import lookup_join
from daybrief.storage.workspace import materialize

# Exclusive upper bound, in hours, of each post age band. Ages beyond the last band are labelled "older".
AGE_BANDS = {"before": 0, "first_hour": 1, "first_day": 24, "first_week": 168}

# Attribution window: maximum hours from view to like. The time bucket size, SEARCH_HOURS, must be at least as long.
MATCH_HOURS = 1
SEARCH_HOURS = 4


def filter_views_and_likes(feed: DataFrame) -> DataFrame:
    """Keep views and likes with a non-null user, post and event date."""
    return filter_valid_events(feed).filter(
        F.col("post_id").isNotNull() & is_action(VIEW, LIKE)
    )


def rank_top_posts(feed: DataFrame, posts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` most viewed posts. Spark applies the limit in each task before shuffling by date.

    Distinct viewers do not affect the rank, and counting them needs one entry per post and user, nearly one per
    event. They are therefore counted in a second pass over the top posts only.
    """
    events = filter_views_and_likes(feed)
    keys = ["event_date", "post_id"]
    daily = (
        events.groupBy(*keys)
        .agg(count_views(), count_likes())
        .filter(F.col("views") > 0)
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("views"), F.desc("likes"), "post_id"
    )
    top_posts = materialize(
        daily.withColumn("place", F.row_number().over(rank_window)).filter(
            F.col("place") <= top_n
        )
    )
    per_viewer = count_user_actions(
        events.filter(is_action(VIEW)).join(top_posts, keys, "semi"), *keys
    )
    viewer_counts = per_viewer.groupBy(*keys).agg(F.count("*").alias("viewers"))
    # Titles are long, so filter the catalogue to the top posts before deduplicating.
    post_details = (
        posts.join(top_posts, "post_id", "semi")
        .select("post_id", "topic", "title")
        .distinct()
    )
    return (
        top_posts.join(viewer_counts, keys)
        .join(post_details, "post_id", "left")
        .select(
            "event_date",
            "place",
            "post_id",
            "topic",
            "title",
            "views",
            "viewers",
            "likes",
            ctr(),
        )
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return distinct posts with their ``published_at`` and ``topic``."""
    return posts.select("post_id", "published_at", "topic").distinct()


def compute_ctr_by_topic_and_age(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute views, likes and CTR by topic and post age at event time."""
    events = feed.filter(F.col("user_id").isNotNull() & is_action(VIEW, LIKE))
    post_age = F.col("event_time") - F.col("published_at")
    age_band = F.when(post_age.isNull(), UNKNOWN)
    for name, hours in AGE_BANDS.items():
        age_band = age_band.when(post_age < interval_literal(hours=hours), name)
    return (
        lookup_join(
            events.select("user_id", "post_id", "action", "event_time"),
            deduplicate_posts(posts),
            "post_id",
            "left",
        )
        .fillna(UNKNOWN, ["topic"])
        .groupBy("topic", age_band.otherwise("older").alias("age_band"))
        .agg(
            count_views(),
            count_likes(),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("post_id").alias("posts"),
        )
        .select("*", ctr())
    )


def attribute_likes_to_views(feed: DataFrame) -> DataFrame:
    """Return distinct views and likes, setting ``viewed_at`` on each like to the latest view in the preceding hour.

    Events are matched per user, post and time bucket. Views in a bucket's last hour are replicated into the next
    bucket to allow matches across the boundary. A single shuffle both deduplicates and groups each bucket's events.
    """
    event_time = F.col("event_time")
    lookback = interval_literal(hours=MATCH_HOURS)
    next_bucket = F.col("slot") + interval_literal(hours=SEARCH_HOURS)
    is_like = is_action(LIKE)
    is_replica = F.col("carried")
    replicas = F.when(
        ~is_like & (event_time + lookback >= next_bucket), F.lit([False, True])
    ).otherwise(F.lit([False]))
    events = (
        filter_views_and_likes(feed)
        .withColumn("slot", tumbling_window_start(f"{SEARCH_HOURS} hours"))
        .withColumn("carried", F.explode(replicas))
        .groupBy(
            "user_id",
            "post_id",
            F.when(is_replica, next_bucket).otherwise(F.col("slot")).alias("slot"),
        )
        .agg(
            F.collect_set(F.struct(event_time, is_like.alias("is_like"))).alias(
                "events"
            )
        )
        .select("user_id", "post_id", "slot", F.inline("events"))
    )
    bucket_window = Window.partitionBy("user_id", "post_id", "slot").orderBy(
        event_time, "is_like"
    )
    view_time = F.when(~F.col("is_like"), event_time)
    latest_view = F.max(view_time).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    viewed_at = F.when(
        F.col("is_like") & (F.col("latest_view") + lookback >= event_time),
        F.col("latest_view"),
    )
    return (
        events.withColumn("latest_view", latest_view)
        .filter(event_time >= F.col("slot"))
        .select(
            "user_id", "post_id", "event_time", "is_like", viewed_at.alias("viewed_at")
        )
    )


def summarize_like_attribution(feed: DataFrame) -> DataFrame:
    """Compute daily counts of views that led to a like and of unattributed likes, plus the mean view-to-like time."""
    is_like = F.col("is_like")
    viewed_at = F.col("viewed_at")
    # An attributed like yields two rows: the like on its own date, and a liked-view marker on the view's date.
    dates = F.posexplode(
        F.array(F.col("event_time").cast("date"), viewed_at.cast("date"))
    ).alias("use", "event_date")
    is_original = F.col("use") == 0
    seconds_to_like = seconds_between(viewed_at, F.col("event_time")).cast("double")
    views = F.count_if(is_original & ~is_like)
    liked_views = F.count_distinct(
        *(
            F.when(~is_original, F.col(name))
            for name in ("user_id", "post_id", "viewed_at")
        )
    )
    return (
        attribute_likes_to_views(feed)
        .select("*", dates)
        .filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            views.alias("views"),
            F.count_if(is_original & is_like).alias("likes"),
            F.count_if(is_like & viewed_at.isNull()).alias("orphan_likes"),
            liked_views.alias("liked_views"),
            F.try_divide(liked_views, views).alias("matched_ctr"),
            F.avg(F.when(is_original, seconds_to_like)).alias("mean_seconds"),
        )
    )
