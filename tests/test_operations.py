"""Test validation and failure recovery for scheduled loads, report editions and user data erasure."""

import re
import shutil
from datetime import date, datetime

import duckdb
import pytest

from daybrief import cli
from daybrief.plans import operations, operations_sql, report
from daybrief.sources.tables import Tables
from daybrief.storage.batches import SnapshotTable
from daybrief.storage.loads import LoadError
from tests.support import (
    LARGE_DATA_SETTINGS,
    account,
    action,
    add_file,
    assert_matches_sql,
    at,
    list_data_files,
    get_physical_plan,
    collect_sorted_rows,
    session_with,
    write_tables,
)

DELETED_USER_ID = 666


@pytest.mark.parametrize(
    "update", [operations.update_first_seen, operations.update_hourly_kpis]
)
def test_rejects_batches_with_gaps_or_overlaps(spark, tmp_path, update):
    logs = write_tables(
        tmp_path / "logs",
        feed_actions=[action(1, "view", f"03-0{day} 10:00") for day in (1, 5, 9)],
    )
    output = str(tmp_path / "table")
    update(spark, logs, output, 1, loaded_before=at("03-04 00:00"))
    original_files = list_data_files(output)

    for batch, start, end in [
        (1, "03-04 00:00", "03-08 00:00"),
        (1, None, None),
        (2, "03-06 00:00", "03-08 00:00"),
        (2, "03-03 00:00", "03-08 00:00"),
        (2, None, None),
        (None, "03-06 00:00", None),
    ]:
        with pytest.raises(LoadError, match="does not follow batch 1"):
            update(spark, logs, output, batch, at(start), at(end))
    update(spark, logs, output, 1, loaded_before=at("03-04 00:00"))
    update(spark, logs, output, loaded_before=at("03-04 00:00"))
    assert list_data_files(output) == original_files


def test_new_load_window_defaults_to_next_batch_id(spark, tmp_path):
    logs = write_tables(
        tmp_path / "logs",
        feed_actions=[action(day, "view", f"03-0{day} 10:00") for day in (1, 5)],
    )
    operations.update_first_seen(
        spark, logs, str(tmp_path), loaded_before=at("03-04 00:00")
    )
    first_seen_df = operations.update_first_seen(
        spark, logs, str(tmp_path), loaded_from=at("03-04 00:00")
    )
    assert collect_sorted_rows(first_seen_df, "user_id", "first_batch") == [
        (1, 1),
        (5, 2),
    ]


def test_incremental_cli_runs_match_full_scan_cohorts(spark, tmp_path):
    logs = write_tables(tmp_path / "logs")
    output = str(tmp_path / "table")
    late_event = action(2, "like", "03-02 10:00", loaded="04-01 09:00")
    daily_batches = [
        [action(1, "view", "03-01 10:00"), action(2, "view", "03-30 10:00")],
        [*(action(user, "view", "03-31 10:00") for user in (1, 2, 3)), late_event],
        [],
    ]
    for rows in daily_batches:
        add_file(logs, "feed_actions", rows)
        assert (
            cli.main(
                [
                    "update_first_seen",
                    "--input",
                    logs,
                    "--output",
                    output,
                    "--retries",
                    "0",
                ]
            )
            == 0
        )
    cohorts_df = operations.cohorts_from_first_seen(spark, logs, output)
    assert (
        assert_matches_sql(cohorts_df, operations_sql.COHORTS_FROM_FIRST_SEEN, logs)
        == 1
    )
    assert collect_sorted_rows(
        operations.update_first_seen(spark, logs, output), "events"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("reach", ["03-10 00:00", "03-27 00:00"])
def test_report_fails_on_stale_first_seen_table(spark, tmp_path, reach):
    feed = [
        action(1, "view", "03-20 10:00", loaded="03-28 10:00"),
        action(1, "view", "03-30 10:00"),
    ]
    logs = write_tables(tmp_path / "logs", feed_actions=feed)
    operations.update_first_seen(spark, logs, str(tmp_path), loaded_before=at(reach))
    with pytest.raises(LoadError, match="first-seen table"):
        report.daily_report(spark, logs, first_seen_in=str(tmp_path))


def test_second_edition_adds_late_arriving_rows_for_its_date_only(spark, tmp_path):
    feed = [
        action(1, "view", "03-29 23:59"),
        action(1, "view", "03-30 00:00"),
        action(None, "view", "03-30 00:10"),
    ]
    feed += [
        action(2, "like", time, loaded="03-31 11:00")
        for time in ("03-29 23:00", "03-30 00:59", "03-30 01:00")
    ]
    logs = write_tables(tmp_path / "logs", feed_actions=feed)

    def publish(day, *edition_args):
        operations.publish_hourly_edition(
            spark, logs, str(tmp_path), date(2024, 3, day), *edition_args
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/hourly_editions").drop("report_date")
        )

    publish(29, 1, at("03-30 11:00"))
    assert publish(30, 1, at("03-31 11:00")) == [(0, 1, 1, 1, 0), (23, 1, 1, 1, 0)]
    assert publish(30, 2) == [(0, 2, 2, 1, 1), (1, 2, 1, 0, 1), (23, 1, 1, 1, 0)]


def test_audit_shuffles_at_most_one_aggregate_with_user_id(spark, awkward_data):
    plan = get_physical_plan(
        operations.log_quality_daily(
            session_with(spark, LARGE_DATA_SETTINGS), awkward_data
        )
    )
    user_shuffles = re.findall(r"Exchange\nInput \[\d+\]: (.*user_id.*)", plan)
    assert (
        max(len(re.findall(r"(?:count|sum)#", columns)) for columns in user_shuffles)
        == 1
    )
    full_row_shuffles = [columns for columns in user_shuffles if "loaded_at" in columns]
    assert sorted(columns.count("#") for columns in full_row_shuffles) == [5, 6]
    assert "Broadcast" not in plan


def test_audit_distinguishes_duplicates_from_rows_differing_in_edge_case_timestamps(
    spark, tmp_path
):
    event_times = [
        None,
        datetime(1, 1, 1),
        datetime(9999, 1, 1),
        at("03-10 02:30"),
        at("03-10 02:30:00.000001"),
    ]
    timestamp_pairs = [
        (time, at(loaded))
        for time in event_times
        for loaded in (None, "03-10 02:30", "03-11 11:00")
    ]
    id_pairs = [
        (1, 2),
        (1, 2),
        (1, None),
        (None, None),
        (None, None),
        (DELETED_USER_ID, 2),
    ]
    feed = [
        (*ids, name, *timestamps)
        for ids in id_pairs
        for name in ("view", "", None)
        for timestamps in timestamp_pairs
    ]
    messages = [
        (*ids, *timestamps) for ids in id_pairs for timestamps in timestamp_pairs
    ]
    logs = write_tables(
        tmp_path, feed_actions=feed, message_actions=messages, app_users=[account(1)]
    )
    audit_df = operations.log_quality_daily(spark, logs)
    assert assert_matches_sql(audit_df, operations_sql.LOG_QUALITY_DAILY, logs) == 6


def assert_erased(spark, logs: str, output: str) -> None:
    assert collect_sorted_rows(
        Tables(spark, f"{output}/event_logs").events,
        "section",
        "user_id",
        "receiver_id",
    ) == [
        *[("feed", 0, None)] * 3,
        ("feed", None, None),
        ("messenger", 0, 1),
        ("messenger", 0, None),
        ("messenger", None, None),
    ]
    assert collect_sorted_rows(
        operations.update_first_seen(spark, logs, output), "user_id", "events"
    ) == [(0, 2), (0, 3)]
    stored_rows = duckdb.read_parquet(
        list(map(str, list_data_files(output))),
        union_by_name=True,
        hive_partitioning=False,
    )
    assert (
        stored_rows.filter(f"{DELETED_USER_ID} IN (user_id, receiver_id)").fetchall()
        == []
    )


def test_rewrite_recovers_and_transforms_rows_from_interrupted_rewrite(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/table", "id bigint")
    SnapshotTable(spark, f"{table.path}_rewritten", table.schema).write(
        spark.range(3), 1
    )
    table.rewrite(lambda df: df.filter("id > 0"))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]
