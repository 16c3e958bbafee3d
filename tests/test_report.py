"""Test the report on logs small enough to verify by hand."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybrief.operators import cohorts
from daybrief.plans import drilldown, operations, report, report_sql, retention
from daybrief.sources.tables import Tables
from tests.support import (
    action,
    add_file,
    assert_matches_sql,
    list_data_files,
    message,
    collect_sorted_rows,
    sample_data,
    write_tables,
)

FEED = [
    *[action(1, "view", "03-31 10:00")] * 2,
    action(1, "like", "03-31 10:15"),
    action(2, "view", "03-31 10:30"),
    action(2, "like", "03-31 10:59:59"),
    *[action(1, "view", "03-31 11:00")] * 4,
    action(1, "like", "03-31 11:05"),
    action(3, "like", "03-31 12:00"),
    action(4, "view", "03-31 23:59:59"),
    action(5, "view", "04-01 00:00"),
    *[action(1, "view", "03-24 10:00"), action(1, "view", "03-24 11:00")] * 2,
    action(1, "like", "03-24 10:10"),
    action(1, "like", "03-24 11:10"),
    action(1, "view", "02-29 10:00"),
    action(2, "view", "02-29 10:10"),
    action(1, "view", "02-29 11:00"),
    *[action(2, "view", "02-29 11:10")] * 3,
]
MESSAGES = [
    *[message(1, 2, "03-31 10:00")] * 2,
    message(1, 3, "03-31 10:05"),
    message(2, 3, "03-31 10:10"),
    message(1, 2, "03-31 11:00"),
    message(3, 1, "03-31 12:00"),
    message(1, 2, "03-24 10:00"),
    *[message(1, 2, "03-24 11:00")] * 3,
    message(1, 2, "02-29 10:00"),
    message(2, 1, "02-29 10:30"),
    message(1, 2, "02-29 11:00"),
]

# For the 10 March report, user 1 is first seen a day before the cohort window and user 5 a day after it.
# User 9 only receives messages, and the last two rows fall on either side of the run time cutoff.
COHORT_DATE = date(2024, 3, 10)
COHORT_MESSAGES = [
    message(1, 2, "03-03 09:00"),
    message(0, 3, "03-04 09:00"),
    message(2, 0, "03-04 10:00"),
    message(4, 0, "03-04 11:00"),
    message(0, 3, "03-04 18:00"),
    message(1, 9, "03-05 09:00"),
    message(0, 2, "03-05 09:00"),
    message(2, 0, "03-05 10:00"),
    message(3, 4, "03-10 12:00"),
    message(5, 1, "03-11 08:00"),
    message(4, 0, "03-11 10:59:59"),
    message(2, 0, "03-11 11:00"),
]


@pytest.fixture
def logs(tmp_path):
    return write_tables(tmp_path / "logs", feed_actions=FEED, message_actions=MESSAGES)


@pytest.fixture
def cohort_logs(tmp_path):
    return write_tables(tmp_path / "logs", message_actions=COHORT_MESSAGES)


def test_summary_keeps_only_hours_present_in_both_logs(spark, logs):
    current_df = (
        report.hourly_summary(spark, logs)
        .filter("series = 'current'")
        .drop("series", "event_hour")
    )
    assert collect_sorted_rows(current_df) == [
        ("10:00:00", 10, 2, 2, 3, 0.66, 1.0, 1.5, 2, 4, 3, 2.0, 1.5),
        ("11:00:00", 11, 1, 1, 4, 0.25, 1.0, 4.0, 1, 1, 1, 1.0, 1.0),
        ("12:00:00", 12, 1, 1, 0, None, 1.0, 0.0, 1, 1, 1, 1.0, 1.0),
    ]


def test_current_mean_is_rounded_before_comparison(spark, logs):
    assert collect_sorted_rows(report.feed_kpi_changes(spark, logs)) == [
        (1, "feed_users", 1.5, 1.0, 2.0, 50.0, -25.0, "more", "less"),
        (2, "likes_per_user", 1.0, 1.0, 0.0, 0.0, None, "less", None),
        (3, "views_per_user", 2.75, 2.0, 1.5, 37.5, 83.33, "more", "more"),
        (4, "ctr", 0.46, 0.5, 0.0, -8.0, None, "less", None),
    ]


def test_narrative_states_direction_of_each_change(spark, logs):
    assert report.feed_narrative(spark, logs).first().text == (
        "Mean hourly feed users = 1.50, 50.00% more than a week ago and -25.00% less than a month ago. "
        "Likes per user = 1.00, 0.00% less than a week ago and not comparable with a month ago. "
        "Views per user = 2.75, 37.50% more than a week ago and 83.33% more than a month ago. "
        "CTR = 0.46, -8.00% less than a week ago and not comparable with a month ago."
    )


def test_null_metric_is_reported_as_not_available(spark, tmp_path):
    days = ("03-31", "03-24", "02-29")
    logs = write_tables(
        tmp_path,
        feed_actions=FEED,
        message_actions=[message(None, 1, f"{day} 10:00") for day in days],
    )
    sentence = "Messages per sender = n/a, not comparable with a week ago and not comparable with a month ago."
    assert sentence in report.messenger_narrative(spark, logs).first().text


def test_comparison_is_empty_when_a_date_is_missing(spark, logs):
    assert report.feed_comparison(spark, logs, date(2024, 3, 24)).isEmpty()
    assert (
        report.feed_narrative(spark, logs, date(2024, 3, 24)).first().text == "No data."
    )


def test_rerun_overwrites_only_its_date_partition(spark, logs, tmp_path):
    output = str(tmp_path / "report")
    report.daily_report(spark, logs, output, date(2024, 3, 24))
    other_partition_files = list_data_files(output)
    first_run_rows = collect_sorted_rows(report.daily_report(spark, logs, output))

    add_file(
        logs, "feed_actions", [action(9, "view", "03-31 10:40", loaded="04-03 00:00")]
    )
    rerun_df = report.daily_report(spark, logs, output)

    assert (
        collect_sorted_rows(rerun_df)
        == collect_sorted_rows(report.report_items(spark, logs))
        != first_run_rows
    )
    assert collect_sorted_rows(rerun_df.select("position").distinct()) == [
        (position,) for position in range(1, 7)
    ]
    assert other_partition_files < list_data_files(output)


def test_report_with_first_seen_table_does_not_need_full_history(
    spark, awkward_data, tmp_path
):
    recent_logs = tmp_path / "recent"
    output = str(tmp_path / "output")
    for table in ("feed_actions", "message_actions"):
        events_df = Tables(spark, awkward_data).read(table)
        required_df = events_df.filter(
            "event_time >= '2024-03-24' OR date(event_time) = '2024-02-29'"
        )
        required_df.write.parquet(f"{recent_logs}/{table}.parquet")
    with pytest.raises(FileNotFoundError, match="no first-seen table"):
        report.daily_report(spark, str(recent_logs), output, first_seen_in=output)

    operations.update_first_seen(spark, awkward_data, output)
    published_df = report.daily_report(
        spark, str(recent_logs), output, first_seen_in=output
    )
    assert_matches_sql(published_df, report_sql.DAILY_REPORT, awkward_data)


def test_report_items_are_stored_in_order(spark, logs):
    sort_keys = [
        (row.position, row.panel, row.series, row.x)
        for row in report.daily_report(spark, logs).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_daily_kpis_count_distinct_users_over_full_day(spark, logs, tmp_path):
    output = str(tmp_path / "digest")
    report.daily_kpis(spark, logs, output)
    assert collect_sorted_rows(report.daily_kpis(spark, logs, output)) == [
        (date(2024, 3, 31), 4, 8, 4, 0.5)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/daily_kpis/text"), "text"
    ) == [("Feed on 2024-03-31: DAU = 4, views = 8, likes = 4, CTR = 0.50.",)]


def test_backfilled_partitions_are_independent_of_date_range(spark, tmp_path):
    logs = sample_data("sf0.001")
    output = str(tmp_path)
    full_month_rows = collect_sorted_rows(report.report_backfill(spark, logs, output))
    out_of_range_files = list_data_files(
        f"{output}/report_backfill/report_date=2024-03-31"
    )

    partial_df = report.report_backfill(
        spark, logs, output, date(2024, 3, 28), date(2024, 3, 30)
    )

    assert partial_df.select("report_date").distinct().count() == 3
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output}/report_backfill"), *partial_df.columns
        )
        == full_month_rows
    )
    assert out_of_range_files and out_of_range_files <= list_data_files(output)


def test_sender_cohorts_respect_run_time_cutoff(spark, cohort_logs):
    assert collect_sorted_rows(
        retention.messenger_retention(spark, cohort_logs, COHORT_DATE)
    ) == [
        (date(2024, 3, 4), 3, 1.0, 0.667, None, None, None, None, None, 0.333),
        (date(2024, 3, 10), 1, 1.0, None, None, None, None, None, None, None),
    ]
    later_run_df = retention.messenger_retention(
        spark, cohort_logs, COHORT_DATE, datetime(2024, 3, 11, 11, 0, 1)
    )
    assert collect_sorted_rows(later_run_df, "day_7") == [(0.667,), (None,)]


def test_receivers_count_as_active_participants(spark, cohort_logs):
    participants_df = retention.messenger_cohorts_participants(
        spark, cohort_logs, COHORT_DATE
    )
    assert collect_sorted_rows(
        participants_df.select(F.day("cohort_date"), "period", "users", "retention")
    ) == [
        (4, 0, 3, 1.0),
        (4, 1, 1, 0.333),
        (4, 6, 2, 0.667),
        (4, 7, 2, 0.667),
        (5, 0, 1, 1.0),
    ]


def test_cohort_extract_is_written_as_sorted_tsv(spark, cohort_logs, tmp_path):
    retention.messenger_cohorts(spark, cohort_logs, str(tmp_path / "text"), COHORT_DATE)
    assert [
        Path(file).read_text().splitlines()
        for file in list_data_files(tmp_path / "text")
    ] == [
        [
            "cohort_date\tactivity_date\tperiod\tusers",
            "2024-03-04\t2024-03-04\t0\t3",
            "2024-03-04\t2024-03-05\t1\t2",
            "2024-03-04\t2024-03-11\t7\t1",
            "2024-03-10\t2024-03-10\t0\t1",
        ]
    ]


def test_full_history_window_returns_all_cohorts(spark):
    logs = sample_data("sf0.001")
    cohorts_df = Tables(spark, logs).per_section(
        lambda df: cohorts.recent_cohorts(df, date(2024, 4, 5), cohort_days=70)
    )
    assert collect_sorted_rows(cohorts_df) == collect_sorted_rows(
        drilldown.all_cohort_counts(spark, logs)
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (drilldown.ordered_lines, ["metric", "series", "hour"]),
        (drilldown.ordered_cohorts, ["cohort_date", "period"]),
    ],
)
def test_ordered_jobs_return_sorted_rows(spark, logs, job, order):
    sort_keys = [[row[name] for name in order] for row in job(spark, logs).collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)
