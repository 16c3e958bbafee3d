"""Hand-computed boundary cases for each job, and reconciliation of drill-downs with the KPIs."""

from datetime import date

import pytest

from daybrief.plans import audience, content, drilldown, kpis, messenger
from tests.support import (
    account,
    action,
    at,
    message,
    collect_sorted_rows,
    write_tables,
)


def test_gap_of_exactly_30_minutes_continues_session(spark, tmp_path):
    feed_rows = [
        action(1, "view", "03-01 23:50"),
        action(1, "like", "03-02 00:50:00.000001"),
    ]
    data_dir = write_tables(
        tmp_path, feed_actions=feed_rows, message_actions=[message(1, 2, "03-02 00:20")]
    )
    assert collect_sorted_rows(
        audience.app_sessions(spark, data_dir),
        "user_id",
        "session_start",
        "session_end",
    ) == [
        (1, at("03-01 23:50"), at("03-02 00:20")),
        (1, at("03-02 00:50:00.000001"), at("03-02 00:50:00.000001")),
    ]


def test_like_is_attributed_to_latest_view_within_preceding_hour(spark, tmp_path):
    events = {
        # Both likes are attributed to the second view, 40 and 60 minutes later, across midnight. Duplicates count once.
        1: [
            ("view", "03-01 23:10"),
            *[("view", "03-01 23:30"), ("like", "03-02 00:10")] * 2,
            ("like", "03-02 00:30"),
        ],
        2: [
            ("view", "03-02 03:00"),
            ("like", "03-02 04:00:00.000001"),
            ("view", "03-02 04:00:01"),
        ],
        3: [("like", "03-02 08:00"), ("view", "03-02 08:00")],
    }
    data_dir = write_tables(
        tmp_path,
        feed_actions=[
            action(user, *event) for user in events for event in events[user]
        ],
    )
    assert collect_sorted_rows(content.like_attribution(spark, data_dir)) == [
        (date(2024, 3, 1), 2, 0, 0, 1, 1 / 2, None),
        (date(2024, 3, 2), 3, 4, 1, 1, 1 / 3, (2400 + 3600 + 0) / 3),
    ]


def test_reply_requires_sender_change_and_ties_break_by_sender(spark, tmp_path):
    messages = [
        (2, "10:00"),
        (1, "10:00"),
        (1, "10:00"),
        (2, "10:00:30"),
        (1, "11:00:30"),
        (2, "12:00:30.5"),
    ]
    data_dir = write_tables(
        tmp_path,
        message_actions=[
            message(user, 3 - user, f"03-01 {time}") for user, time in messages
        ],
    )
    # The reply times are 0, 3600 and 3600.5 seconds.
    assert collect_sorted_rows(messenger.reply_times(spark, data_dir)) == [
        (date(2024, 3, 1), 5, 3, 2, 3600.0, 3600.5)
    ]


def test_burst_requires_20_distinct_receivers_in_under_10_minutes(spark, tmp_path):
    base_rows = [
        message(sender, receiver, "03-01 10:05")
        for sender in (1, 2, 3)
        for receiver in range(100, 119)
    ]
    boundary_rows = [
        message(1, 119, "03-01 10:14:59.999999"),
        message(2, 119, "03-01 10:15"),
        message(3, 118, "03-01 10:06"),
    ]
    bursts_df = messenger.message_bursts(
        spark, write_tables(tmp_path, message_actions=base_rows + boundary_rows)
    )
    assert collect_sorted_rows(bursts_df, "user_id", "peak_receivers", "peak_time") == [
        (1, 20, at("03-01 10:14:59.999999"))
    ]


def test_funnel_requires_ordered_steps_within_first_week_and_allows_ties(
    spark, tmp_path
):
    step_times = {
        1: ("03-04 12:00", "03-04 12:00", "03-11 11:30"),
        2: ("03-04 13:00", "03-04 14:00", "03-11 12:00"),
        3: ("03-04 14:00", "03-04 13:00", "03-04 15:00"),
        4: ("03-04 11:59", "03-04 13:00", "03-04 15:00"),
    }
    data_dir = write_tables(
        tmp_path,
        app_users=[account(user, "03-04 12:00") for user in step_times],
        feed_actions=[
            action(user, *step)
            for user in step_times
            for step in zip(("view", "like"), step_times[user])
        ],
        message_actions=[message(user, 9, step_times[user][2]) for user in step_times],
    )
    assert collect_sorted_rows(audience.activation_funnel(spark, data_dir)) == [
        (date(2024, 3, 4), "ads", 4, 3, 2, 1, 167.5)
    ]


def test_growth_accounting_week_starts_at_midnight_on_monday(spark, tmp_path):
    visits = [
        (1, "03-10 23:59:59.999999"),
        (1, "03-11 00:00"),
        (2, "03-04 00:00"),
        (2, "03-18 00:00"),
    ]
    data_dir = write_tables(
        tmp_path, feed_actions=[action(user, "view", time) for user, time in visits]
    )
    weekly_df = audience.weekly_growth_accounting(spark, data_dir).filter(
        "week_start BETWEEN '2024-03-04' AND '2024-03-25'"
    )
    metric_columns = ("new_users", "retained_users", "returned_users", "lost_users")
    assert collect_sorted_rows(
        weekly_df.filter("section = 'feed'"), "week_start", *metric_columns
    ) == [
        (date(2024, 3, 4), 2, 0, 0, 0),
        (date(2024, 3, 11), 0, 1, 0, 1),
        (date(2024, 3, 18), 0, 0, 1, 1),
        (date(2024, 3, 25), 0, 0, 0, 1),
    ]


def test_drilldown_views_and_likes_reconcile_with_hourly_kpis(spark, awkward_data):
    action_counts_df = (
        drilldown.views_and_likes(spark, awkward_data).groupBy("action").count()
    )
    likes, views = (
        kpis.feed_hourly(spark, awkward_data).groupBy().sum("likes", "views").first()
    )
    assert collect_sorted_rows(action_counts_df) == [("like", likes), ("view", views)]


@pytest.mark.parametrize(
    ("job", "figures"),
    [
        (kpis.feed_hourly, ("likes", "views")),
        (kpis.messenger_hourly, ("messages", "receivers")),
    ],
)
def test_hourly_totals_match_kpis(spark, awkward_data, job, figures):
    kpis_df = job(spark, awkward_data).withColumnRenamed("contact_pairs", "receivers")
    totals_df = drilldown.hourly_totals(spark, awkward_data)
    has_activity = " + ".join(figures) + " > 0"
    assert collect_sorted_rows(
        totals_df.filter(has_activity), "event_hour", *figures
    ) == collect_sorted_rows(kpis_df.filter(has_activity), "event_hour", *figures)
