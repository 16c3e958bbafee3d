"""Tests comparing approximate with exact results, including at sizes where sketches are no longer exact."""

from bisect import bisect_left, bisect_right

import duckdb
import numpy as np
import pytest

from daybrief.plans import audience_sql, content, estimates
from daybrief.plans.common_sql import EVENTS, FEED, HOUR, LIKES, VIEWS, seconds
from tests.support import (
    account,
    action,
    collect_sorted_rows,
    run_sql,
    sample_data,
    write_tables,
)

SKEWED_EVENTS_SQL = """
SELECT CAST(CASE WHEN range % 3 = 0 THEN 0 WHEN range % 10 = 1 THEN sqrt(hash(range) % 2500)
                 ELSE hash(range) % 150000 END AS BIGINT) AS user_id,
       TIMESTAMP '2024-03-29' + to_hours(CAST(hash(range, 1) % 6 * 12 AS BIGINT)) AS event_time,
       event_time + to_microseconds(CAST(exp(hash(range, 2) % 26000 / 1000) AS BIGINT) - 50) AS loaded_at
FROM range(600000)
"""


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write skewed logs with tens of thousands of users per hour and one hot key holding a third of the rows."""
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    extra_columns = {
        "feed_actions": "user_id AS post_id, 'view' AS action",
        "message_actions": "-user_id AS receiver_id",
    }
    for table, columns in extra_columns.items():
        duckdb.execute(
            f"COPY (SELECT *, {columns} FROM ({SKEWED_EVENTS_SQL})) TO '{data_dir}/{table}.parquet/crowd.parquet'"
        )
    return data_dir


@pytest.fixture(params=["sample", "awkward_data", "crowded_data"])
def logs(request):
    return (
        sample_data("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def index_by_key(rows, key_length=2):
    return {tuple(row[:key_length]): row[key_length:] for row in rows}


def pair_estimates_with_exact(df, sql, data_dir):
    """Pair estimated and exact metrics, keyed on the first two columns. Both sides must have the same keys."""
    estimated = index_by_key(collect_sorted_rows(df))
    exact = index_by_key(run_sql(sql, data_dir).fetchall())
    assert estimated.keys() == exact.keys() and exact
    return [(estimated[key], exact[key]) for key in exact]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 3) and (estimate == 0) == (
        exact == 0
    )


def test_approx_hourly_users_within_tolerance(spark, logs):
    sql = f"SELECT section, {HOUR}, count(*), count(DISTINCT user_id) FROM {EVENTS} WHERE {HOUR} NOTNULL GROUP BY ALL"
    for (event_count, estimate), (row_count, user_count) in pair_estimates_with_exact(
        estimates.approx_hourly_users(spark, logs), sql, logs
    ):
        assert event_count == row_count and is_close(estimate, user_count)


def test_approx_rolling_active_users_within_tolerance(spark, logs):
    rolling_df = estimates.approx_rolling_active_users(spark, logs)
    for estimated, exact in pair_estimates_with_exact(
        rolling_df, audience_sql.ROLLING_ACTIVE_USERS, logs
    ):
        assert all(map(is_close, estimated, exact))


def test_rolling_active_users_update_incrementally(spark, tmp_path):
    for day, users in (("03-30", [1, 2]), ("03-31", [2, 3])):
        data_dir = write_tables(
            tmp_path / day,
            feed_actions=[action(user, "view", f"{day} 10:00") for user in users],
        )
        rolling_df = estimates.approx_rolling_active_users(
            spark, data_dir, str(tmp_path / "out"), history_days=1
        )
    assert collect_sorted_rows(rolling_df.drop("event_date")) == [
        ("app", 2, 3, 3),
        ("feed", 2, 3, 3),
        ("messenger", 0, 0, 0),
    ]


def test_approx_returning_audience_within_tolerance(spark, logs):
    sql = f"""
    WITH days AS (
        SELECT event_date, list(DISTINCT user_id) AS users FROM {FEED}
        WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1
    )
    SELECT a.event_date, b.event_date, b.event_date - a.event_date, list_unique(a.users || b.users) AS either,
           len(a.users) + len(b.users) - either
    FROM days a JOIN days b ON a.event_date < b.event_date
    """
    pairs = pair_estimates_with_exact(
        estimates.approx_returning_audience(spark, logs), sql, logs
    )
    for (days_apart, estimate), (
        expected_days_apart,
        union_size,
        intersection_size,
    ) in pairs:
        assert days_apart == expected_days_apart and abs(
            estimate - intersection_size
        ) <= max(0.03 * union_size, 3)


def test_approx_arrival_delay_within_rank_tolerance(spark, logs):
    delay_expr = seconds("event_time", "loaded_at")
    sql = f"SELECT section, event_date, list_sort(list({delay_expr})) FROM {EVENTS} WHERE event_date NOTNULL GROUP BY ALL"
    for (event_count, *quantiles, max_delay), (delays,) in pair_estimates_with_exact(
        estimates.approx_arrival_delay(spark, logs), sql, logs
    ):
        assert (event_count, max_delay) == (len(delays), delays[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * event_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * event_count
                <= max_rank + tolerance
            )


def test_approx_heavy_hitters_within_tolerance(spark, logs):
    sql = """
    SELECT role, id, count(*), sum(count(*)) OVER (PARTITION BY role) FROM (
        SELECT 'feed_user' AS role, user_id AS id FROM feed_actions
        UNION ALL SELECT unnest(['sender', 'receiver']), unnest([user_id, receiver_id]) FROM message_actions
    ) WHERE id IS NOT NULL GROUP BY role, id
    """
    heavy_hitters = index_by_key(
        collect_sorted_rows(estimates.approx_heavy_accounts(spark, logs))
    )
    exact_counts = index_by_key(run_sql(sql, logs).fetchall())
    assert {
        key
        for key, (row_count, total) in exact_counts.items()
        if row_count >= 0.002 * total
    } <= heavy_hitters.keys()
    for key, (estimate, role_total) in heavy_hitters.items():
        row_count, total = exact_counts[key]
        assert (
            role_total == total
            and row_count >= 0.001 * total
            and abs(estimate - row_count) <= 0.001 * total
        )


def assert_matches_reference_bootstrap(spark, data_dir):
    sql = f"""
    SELECT exp_group, list([likes, views] ORDER BY user_id) FROM (
        SELECT user_id, {LIKES} AS likes, {VIEWS} AS views FROM feed_actions GROUP BY 1
    ) JOIN app_users USING (user_id) WHERE views > 0 AND exp_group IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    intervals = collect_sorted_rows(content.experiment_ctr_bootstrap(spark, data_dir))
    rng = np.random.default_rng(1)
    for interval, (group, user_stats) in zip(
        intervals, run_sql(sql, data_dir).fetchall(), strict=True
    ):
        likes, views = np.array(user_stats).T
        weights = rng.multinomial(
            len(user_stats), np.full(len(user_stats), 1 / len(user_stats)), size=20_000
        )
        low, high = np.quantile(weights @ likes / (weights @ views), [0.025, 0.975])
        assert interval[:3] == (group, len(user_stats), likes.sum() / views.sum())
        assert interval[3:] == pytest.approx((low, high), abs=(high - low) / 10)


def test_bootstrap_intervals_on_sample_data(spark):
    assert_matches_reference_bootstrap(spark, sample_data("sf0.01"))


@pytest.mark.parametrize("users", [200, 3000])
def test_bootstrap_intervals_on_skewed_data(spark, tmp_path, users):
    rows = [
        action(user, name, None)
        for user in range(1, users)
        for name in ["view"] * 4 + ["like"] * (user % 3)
    ]
    rows += [action(0, "view", None)] * (users // 2)
    data_dir = write_tables(
        tmp_path / "forwards", feed_actions=rows, app_users=map(account, range(users))
    )
    reversed_dir = write_tables(
        tmp_path / "backwards",
        feed_actions=rows[::-1],
        app_users=map(account, range(users)),
    )
    assert_matches_reference_bootstrap(spark, data_dir)
    intervals = [
        collect_sorted_rows(content.experiment_ctr_bootstrap(spark, path))
        for path in (data_dir, reversed_dir)
    ]
    assert intervals[0] == intervals[1]


def test_ctr_test_handles_zero_variance_and_missing_control_group(spark, tmp_path):
    rows = [
        action(user, name, None)
        for user in range(40)
        for name in ["view"] * 10 + ["like"] * (1 + 2 * (user % 2))
    ]
    columns = ("exp_group", "control_users", "std_error", "t_statistic", "u_statistic")

    def run_ctr_test(case_name, groups):
        accounts = [account(user, group=groups[user % 2]) for user in range(40)]
        data_dir = write_tables(
            tmp_path / case_name, feed_actions=rows, app_users=accounts
        )
        return collect_sorted_rows(
            content.experiment_ctr_test(spark, data_dir), *columns
        )

    assert run_ctr_test("constant", [0, 1]) == [(1, 20, 0.0, None, 400.0)]
    assert run_ctr_test("uncontrolled", [None, 1]) == [(1, 0, None, None, 0.0)]
