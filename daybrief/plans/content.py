"""Jobs for feed content analytics and the click-through rate (CTR) experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybrief.operators import content, experiments
from daybrief.sources.tables import Tables


def top_posts_daily(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the most viewed posts per day with their reach, likes and CTR."""
    tables = Tables(spark, data_dir)
    return content.rank_top_posts(tables.feed, tables.posts, places)


def topic_ctr_by_post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, likes and CTR by topic and post age to measure engagement decay."""
    tables = Tables(spark, data_dir)
    return content.compute_ctr_by_topic_and_age(tables.feed, tables.posts)


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes to views, returning a daily CTR that cannot exceed 1 and the count of unattributed likes."""
    return content.summarize_like_attribution(Tables(spark, data_dir).feed)


def experiment_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment group's per-user CTR with the control group using Welch's t and Mann-Whitney U."""
    tables = Tables(spark, data_dir)
    return experiments.compare_with_control(
        experiments.get_participants(tables.feed, tables.users)
    )


def experiment_ctr_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment group's overall CTR with a 95% bootstrap confidence interval, clustered by user."""
    tables = Tables(spark, data_dir)
    return experiments.compute_bootstrap_intervals(
        experiments.get_participants(tables.feed, tables.users)
    )
