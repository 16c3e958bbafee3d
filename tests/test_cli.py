"""Tests for CLI defaults, options, retries and exit codes."""

from datetime import date, datetime

import pytest

from daybrief import cli
from tests.support import action, collect_sorted_rows, write_tables


@pytest.fixture
def pauses(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(cli, "sleep", sleep_calls.append)
    return sleep_calls


def parse(*args):
    return cli.build_parser(datetime(2025, 3, 1, 11)).parse_args(
        [*args, "--input", "in", "--output", "out"]
    )


def test_dates_default_to_previous_day():
    assert parse("daily_report").report_date == date(2025, 2, 28)
    assert parse("report_backfill").last_date == date(2025, 2, 28)


def test_help_lists_all_jobs():
    help_text = cli.build_parser(datetime(2025, 3, 1)).format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_empty_input_writes_both_no_data_messages(spark, empty_data, tmp_path, pauses):
    path_args = ["--input", empty_data, "--output", str(tmp_path)]
    assert cli.main(["daily_report", *path_args, "--report-date", "2024-01-05"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/daily_report"),
        "report_date",
        "position",
        "text",
    ) == [
        (date(2024, 1, 5), 2, "No data."),
        (date(2024, 1, 5), 4, "No data."),
    ]
    assert pauses == []


def test_returned_dataframe_is_written_under_job_name(spark, tmp_path, pauses):
    data_dir = write_tables(tmp_path, feed_actions=[action(1, "view", "03-01 10:00")])
    assert (
        cli.main(["feed_hourly", "--input", data_dir, "--output", str(tmp_path)]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/feed_hourly"), "feed_users"
    ) == [(1,)]


def test_run_fails_after_two_retries_five_minutes_apart(spark, tmp_path, pauses):
    assert (
        cli.main(
            [
                "daily_report",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 1
    )
    assert pauses == [300, 300]


def test_run_succeeds_on_retry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "sleep", lambda seconds: write_tables(tmp_path))
    assert (
        cli.main(
            [
                "daily_kpis",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "digest"),
            ]
        )
        == 0
    )
