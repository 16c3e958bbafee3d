"""Tests for streaming tables with out-of-order events, small batches, restarts and batch replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from daybrief.plans import live, live_sql, operations, operations_sql
from daybrief.sources.tables import Tables
from daybrief.storage.batches import MAX_PARTS_SETTING, PartitionedLedger, SnapshotTable
from daybrief.streaming.hourly import FeedHours, MessengerHours
from daybrief.streaming.resends import DeduplicatedMessages
from tests.awkward import generate_edge_case_tables
from tests.support import (
    action,
    add_file,
    assert_matches_sql,
    at,
    list_data_files,
    message,
    collect_sorted_rows,
    session_with,
    write_tables,
)

STREAMS = [name for name in vars(live) if name.startswith("stream_")]


def undo_last_commit(output_dir: Path, and_snapshot: bool) -> None:
    """Simulate a crash that leaves the last batch fully or partially written but uncommitted."""
    batch_id = max(
        int(file.name) for file in output_dir.glob("checkpoint/commits/[0-9]")
    )
    commit_markers = [*output_dir.glob(f"checkpoint/commits/*{batch_id}*")]
    if and_snapshot:
        commit_markers += output_dir.glob(f"*/batch={batch_id}/_SUCCESS")
    for file in commit_markers:
        file.unlink()


def run_with_crashes(spark, name: str, folder: Path) -> int:
    job = getattr(live, name)
    input_dir = write_tables(folder / "logs")
    output_dir = folder / "table"
    tables = generate_edge_case_tables(seed=1)
    feed = tables["feed_actions"]
    messages = tables["message_actions"]
    for rows in (feed, messages):
        Random(2).shuffle(rows)
    # Ingest the sources at different rates: the feed leads first, then the messenger.
    input_batches = [
        (feed[:150], messages[:10]),
        (feed[150:400], messages[10:1200]),
        (feed[400:], messages[1200:]),
    ]
    for batch_index, (new_actions, new_messages) in enumerate(input_batches):
        if batch_index:
            undo_last_commit(output_dir / name, and_snapshot=batch_index == 2)
        add_file(input_dir, "feed_actions", new_actions)
        add_file(input_dir, "message_actions", new_messages)
        # Backdate the last files to simulate a year-old backlog moved into the input directory.
        for file in Path(input_dir).glob("*/part-003.parquet"):
            os.utime(file, (0, time.time() - 365 * 86_400))
        result_df = job(spark, input_dir, str(output_dir))
    return assert_matches_sql(result_df, getattr(live_sql, name.upper()), input_dir)


@pytest.fixture(scope="module")
def crashed_runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {
            name: pool.submit(
                run_with_crashes, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_crashes_old_files_and_out_of_order_events(
    crashed_runs, name
):
    assert crashed_runs[name].result() > 0


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a source file, runs a streaming job and collects its sorted output rows."""

    def append_and_run(job, rows, table_name="feed_actions"):
        add_file(tmp_path / "logs", table_name, rows)
        return collect_sorted_rows(
            job(spark, str(tmp_path / "logs"), str(tmp_path / "table"))
        )

    return append_and_run


def test_late_event_moves_user_to_earlier_cohort(deliver):
    initial_events = [
        action(1, "view", "03-10 10:00"),
        action(1, "view", "03-16 10:00"),
        action(2, "view", "03-05 10:00"),
    ]
    assert len(deliver(live.stream_feed_cohorts, initial_events)) == 3
    assert deliver(live.stream_feed_cohorts, [action(1, None, "03-05 10:00")]) == [
        (date(2024, 3, 5), 0, 2, 1.0),
        (date(2024, 3, 5), 5, 1, 0.5),
    ]


def test_late_event_merges_two_sessions_across_midnight(deliver):
    initial_events = [
        action(1, "view", "03-01 23:45"),
        action(1, "view", "03-02 00:45"),
    ]
    assert len(deliver(live.stream_feed_sessions, initial_events)) == 2
    assert deliver(live.stream_feed_sessions, [action(1, "like", "03-02 00:15")]) == [
        (1, at("03-01 23:45"), at("03-02 00:45"), 3, 2, 1)
    ]


def test_sessionization_handles_sentinel_timestamps(deliver):
    rows = [
        action(1, "view", event_time, loaded="03-01 00:00")
        for event_time in (datetime.min, datetime.max)
    ]
    deliver(live.stream_feed_sessions, rows)
    assert deliver(live.stream_feed_sessions, rows) == [
        (1, row[3], row[3], 2, 2, 0) for row in rows
    ]


def test_late_views_retract_alert(deliver):
    assert deliver(
        live.stream_week_ago_alerts, [action(1, "view", "03-24 10:00")] * 10
    ) == [(at("03-31 10:00"), 0, 10, -100.0, "less")]
    assert (
        deliver(live.stream_week_ago_alerts, [action(1, "view", "03-31 10:59")] * 6)
        == []
    )


def test_total_outage_raises_alert_and_late_views_retract_it(spark, tmp_path):
    def collect_alerts(day):
        return collect_sorted_rows(
            live.stream_week_ago_alerts(
                spark, str(tmp_path), str(tmp_path), report_date=date(2024, 3, day)
            )
        )

    add_file(tmp_path, "feed_actions", [action(1, "view", "03-24 10:00")] * 10)
    assert collect_alerts(30) == []
    assert collect_alerts(31) == [(at("03-31 10:00"), 0, 10, -100.0, "less")]
    add_file(tmp_path, "feed_actions", [action(1, "view", "03-31 10:00")] * 10)
    assert collect_alerts(31) == []


def test_late_event_extends_start_of_multi_day_session(deliver):
    session_start = at("03-01 00:00")
    deliver(
        live.stream_feed_sessions,
        [
            action(1, "view", session_start + timedelta(minutes=30 * n))
            for n in range(300)
        ],
    )
    assert deliver(live.stream_feed_sessions, [action(1, "like", "02-29 23:30")]) == [
        (1, at("02-29 23:30"), at("03-07 05:30"), 301, 300, 1)
    ]


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if not name.endswith(("resends", "alerts"))]
)
def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, name
):
    original_read = PartitionedLedger.read
    file_counts = []

    def read_and_count_files(ledger, divisions=None, before=None):
        df = original_read(ledger, divisions, before)
        if divisions is not None:
            file_counts.append(len(df.inputFiles()))
        return df

    session = session_with(
        spark, {MAX_PARTS_SETTING: 2, "spark.sql.shuffle.partitions": 2}
    )
    job = getattr(live, name)
    history = [
        (user_id, at("02-01 10:00") + timedelta(days=user_id)) for user_id in range(20)
    ]
    feed = [action(user_id, "view", ts) for user_id, ts in history]
    messages = [message(1, 2, ts) for _, ts in history]
    input_dir = write_tables(
        tmp_path / "logs", feed_actions=feed, message_actions=messages
    )
    job(session, input_dir, str(tmp_path))
    for batch_index in range(6):
        event_time = at("03-20 10:00") + timedelta(
            days=batch_index if "cohorts" in name else 0, minutes=batch_index
        )
        late_events = [action(0, "like", "02-01 10:05")] * (batch_index == 4)
        add_file(
            input_dir, "feed_actions", [action(99, "view", event_time), *late_events]
        )
        add_file(
            input_dir, "message_actions", [message(99, batch_index % 2, event_time)]
        )

    monkeypatch.setattr(PartitionedLedger, "read", read_and_count_files)
    assert_matches_sql(
        job(session, input_dir, str(tmp_path), 1),
        getattr(live_sql, name.upper()),
        input_dir,
    )
    assert len(file_counts) >= 6 and max(file_counts) <= 6
    assert any(tmp_path.rglob("compacted=1"))


def test_late_arrival_cutoff_is_two_hours_after_window_start(spark, deliver, tmp_path):
    on_time_row = message(1, 2, "03-01 10:59", "03-01 11:59:59.999999")
    late_row = message(3, 4, "03-01 10:59", "03-01 12:00")
    assert deliver(
        live.stream_messenger_hourly,
        [on_time_row, late_row, late_row],
        "message_actions",
    ) == [(at("03-01 10:00"), 1, 1, 1, 1.0, 1.0, 2)]
    late_df = MessengerHours(
        spark, f"{tmp_path}/table/stream_messenger_hourly"
    ).late_rows.read()
    assert collect_sorted_rows(late_df.drop("batch")) == [late_row, late_row]


def test_drops_duplicates_and_quarantines_invalid_rows(spark, deliver, tmp_path):
    rows = [
        message(1, None, "02-01 10:00"),
        message(None, 2, "02-01 10:00"),
        message(1, 2, None),
    ]
    valid_rows = deliver(live.stream_drop_resends, rows, "message_actions")
    duplicate_row = message(1, None, "02-01 10:00", loaded="12-31 00:00")
    assert (
        deliver(live.stream_drop_resends, [duplicate_row], "message_actions")
        == valid_rows
        == [(1, None, at("02-01 10:00"))]
    )
    quarantine_df = DeduplicatedMessages(
        spark, f"{tmp_path}/table/stream_drop_resends"
    ).quarantine.read()
    assert collect_sorted_rows(quarantine_df, "reason") == [("no_time",), ("no_user",)]


def test_running_query_processes_one_file_per_batch(spark, tmp_path):
    add_file(tmp_path, "feed_actions", [action(1, "view", "03-01 10:00")])
    table = FeedHours(spark, str(tmp_path / "table"))
    query = table.follow(
        Tables(spark, str(tmp_path)).stream("feed_actions", files_per_batch=1),
        "100 milliseconds",
    )
    try:
        add_file(
            tmp_path,
            "feed_actions",
            [action(1, "like", "03-01 10:30"), action(2, "view", "03-01 10:40")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.hours.last_batch() == 1
    assert collect_sorted_rows(table.read()) == [
        (at("03-01 10:00"), 2, 1, 2, 0.5, 0.5, 1.0)
    ]


def test_late_merge_resumes_after_failure_and_is_idempotent(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_write = SnapshotTable.write

    def fail_on_merge_batch(table, df, batch):
        if batch == 2:
            raise InterruptedError
        original_write(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "write", fail_on_merge_batch)
        operations.hourly_kpis_late_merge(spark, awkward_data, str(tmp_path))
    operations.hourly_kpis_late_merge(spark, awkward_data, str(tmp_path))
    files_before_rerun = list_data_files(tmp_path)

    rerun_df = operations.hourly_kpis_late_merge(spark, awkward_data, str(tmp_path))
    assert_matches_sql(rerun_df, operations_sql.HOURLY_KPIS_LATE_MERGE, awkward_data)
    assert list_data_files(tmp_path) == files_before_rerun


def test_first_seen_updates_incrementally_without_source_history(spark, tmp_path):
    batches = {
        1: [
            action(1, "view", "03-05 10:00"),
            action(2, "view", "03-05 10:00"),
            action(None, "view", "03-05 10:00"),
        ],
        2: [
            action(1, "view", "03-01 10:00", loaded="03-06 09:00"),
            *[action(3, "view", "03-06 10:00")] * 2,
        ],
        3: [action(1, "view", "03-09 10:00")],
    }
    for run_index, batch_id in enumerate([1, 2, 2, 3, 1]):
        input_dir = write_tables(
            tmp_path / f"delivery-{run_index}", feed_actions=batches[batch_id]
        )
        first_seen_df = operations.update_first_seen(
            spark, input_dir, str(tmp_path / "table"), batch_id
        )
    assert collect_sorted_rows(first_seen_df) == [
        ("feed", 1, date(2024, 3, 1), date(2024, 3, 9), 3, 1, True),
        ("feed", 2, date(2024, 3, 5), date(2024, 3, 5), 1, 1, False),
        ("feed", 3, date(2024, 3, 6), date(2024, 3, 6), 2, 2, False),
    ]


def test_cohorts_from_incremental_first_seen_match_full_recompute(
    spark, awkward_data, tmp_path
):
    cutoff = datetime(2024, 3, 26)
    operations.update_first_seen(
        spark, awkward_data, str(tmp_path), 1, loaded_before=cutoff
    )
    operations.update_first_seen(
        spark, awkward_data, str(tmp_path), 2, loaded_from=cutoff
    )
    cohorts_df = operations.cohorts_from_first_seen(spark, awkward_data, str(tmp_path))
    assert (
        assert_matches_sql(
            cohorts_df, operations_sql.COHORTS_FROM_FIRST_SEEN, awkward_data
        )
        > 0
    )
