"""Test the query plan properties that determine performance at scale."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from daybrief.operators import histograms, skew
from daybrief.plans import audience, content, kpis, messenger, report, retention
from daybrief.storage.workspace import materialize, create_small_dataframe
from tests.support import (
    LARGE_DATA_SETTINGS,
    action,
    get_physical_plan,
    capture_plans,
    collect_sorted_rows,
    sample_data,
    session_with,
    write_tables,
)


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def large(spark):
    return session_with(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.adaptive.coalescePartitions.enabled": False},
    )


def test_comparison_scans_each_log_once_for_three_dates(spark):
    plan = get_physical_plan(report.kpi_chart_series(spark, sample_data("sf0.001")))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 2
    assert all(
        day in predicates
        for predicates in pushed_filters
        for day in ("2024-03-31", "2024-03-24", "2024-02-29")
    )
    assert not re.search("post_id|loaded_at", plan)


def test_full_report_scans_each_log_twice(spark):
    items_df = report.report_items(spark, sample_data("sf0.001"))
    items_df.collect()
    executed_plan = get_physical_plan(items_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 4


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (kpis.feed_hourly, 1, 2),
        (kpis.messenger_hourly, 1, 3),
        (kpis.user_hour_activity, 2, 3),
        (retention.feed_retention, 1, 3),
        # Two shuffles per log, since the logs are aggregated separately.
        (retention.cohort_user_days, 2, 4),
        (audience.app_sessions, 2, 2),
        (audience.rolling_active_users, 2, 4),
        # Only the first shuffle moves event-level rows.
        (content.like_attribution, 1, 3),
    ],
)
def test_jobs_have_expected_scan_and_shuffle_counts(large, job, scans, shuffles):
    plan = get_physical_plan(job(large, sample_data("sf0.001")))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (scans, shuffles)


def final_plans(session, job) -> list[str]:
    get_executed_plans = capture_plans(session)
    job(session, sample_data("sf0.001")).collect()
    return get_executed_plans()


# A non-broadcast join needs an extra scan of the join key to detect hot keys.
@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (messenger.reply_times, 1),
        (content.topic_ctr_by_post_age, 2),
        (audience.activation_funnel, 6),
    ],
)
def test_multi_step_jobs_have_expected_log_scan_counts(large, job, passes):
    log_scan_pattern = re.compile("ReadSchema: .*(event_time|action):")
    assert len(list(filter(log_scan_pattern.search, final_plans(large, job)))) == passes


def test_post_ranking_avoids_per_user_aggregation(large, tmp_path):
    viewers = {1: [1, 1, 1, 2], 2: [3, 4, 5], 3: [6, 7]}
    views = [
        action(user, "view", "03-01 10:00", post)
        for post in viewers
        for user in viewers[post]
    ]
    other_events = [
        action(8, "like", "03-01 11:00"),
        action(None, "view", "03-01 11:00"),
        action(9, "view", "03-02 10:00"),
    ]
    get_executed_plans = capture_plans(large)
    top_posts_df = content.top_posts_daily(
        large, write_tables(tmp_path, feed_actions=views + other_events), places=2
    )

    assert collect_sorted_rows(
        top_posts_df, "place", "post_id", "views", "viewers", "likes"
    ) == [
        (1, 1, 1, 1, 0),
        (1, 1, 4, 2, 1),
        (2, 2, 3, 3, 0),
    ]
    (ranking_plan,) = (plan for plan in get_executed_plans() if "row_number" in plan)
    assert not re.search(r"^Keys .*user_id", ranking_plan, re.MULTILINE)


def test_pagerank_iterations_do_not_reshuffle_cached_edges(large):
    iteration_plans = [
        plan
        for plan in final_plans(large, messenger.messenger_influence_rank)
        if "InMemoryTableScan" in plan
    ]
    assert len(iteration_plans) > 2
    assert not any(
        re.search(r"Exchange\nInput .*share.*\nArguments: .*ENSURE_REQUIREMENTS", plan)
        for plan in iteration_plans
    )


def make_skewed_keys(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_mitigates_skew_and_matches_plain_join(large, how):
    df = make_skewed_keys(large)
    lookup_df = materialize(
        large.range(0, 30_000, 2).selectExpr("id AS key", "-id AS detail")
    )
    joined_df = skew.lookup_join(df, lookup_df, "key", how)
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert set(skew.find_hot_keys(df, "key")) == {0, None}
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_large_lookup_join_scales_partitions_with_row_count(spark, with_hot_keys):
    session = session_with(
        spark, {**LARGE_DATA_SETTINGS, "spark.daybrief.joinTaskRows": 1000}
    )
    df = (
        make_skewed_keys(session)
        if with_hot_keys
        else session.range(30_000).selectExpr("id + 1 AS key")
    )
    lookup_df = session.range(0, 30_000, 2).selectExpr("id AS key", "-id AS detail")
    joined_df = skew.lookup_join(df, lookup_df, "key", "left")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]

    assert max(partition_sizes) < 2500
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"})
    small_df, large_df = (
        materialize(session.range(num_rows).toDF("key")) for num_rows in (100, 100_000)
    )
    assert "Broadcast" in get_physical_plan(
        skew.lookup_join(make_skewed_keys(session), small_df, "key", "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(make_skewed_keys(session), large_df, "key", "left")
    )


def test_bucketed_percentiles_match_full_sort(spark):
    rng = Random(5)
    percentiles = {"lowest": 1, "median": 50, "p90": 90, "highest": 100}
    groups = {
        "single": [3.5],
        "ties": [0.0] * 50 + [7.0] * 50,
        "one_band": [1000 + rng.random() for _ in range(333)],
        "wide": [10 ** rng.uniform(-6, 9) for _ in range(1000)],
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    values_df = create_small_dataframe(spark, rows, "kind string, value double")
    histogram_df = values_df.groupBy("kind", "value").agg(F.count("*").alias("weight"))
    assert collect_sorted_rows(
        histograms.compute_exact_percentiles(histogram_df, ["kind"], percentiles)
    ) == [
        (
            name,
            *(
                sorted(group)[-(-percentile * len(group) // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for name, group in sorted(groups.items())
    ]
