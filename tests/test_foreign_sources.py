"""Tests for external sources: logs with custom column names and schemaless TSV files."""

from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybrief.plans import report, report_sql
from daybrief.sources.mapped import read_mapped_log
from daybrief.sources.schemas import SchemaError
from tests.support import (
    assert_matches_sql,
    at,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)

FEED_COLUMN_MAPPING = {"event_time": "time"}
MESSAGE_COLUMN_MAPPING = {"event_time": "time", "receiver_id": "to", "user_id": "from"}


def write_source_logs(
    data_dir: str, output_dir: Path, time_expr: str
) -> tuple[str, str]:
    """Write both logs with only the report's required columns, using source column names, and return their paths."""
    projections = {
        "feed_actions": "action, user_id",
        "message_actions": 'receiver_id AS "to", user_id AS "from"',
    }
    for table, columns in projections.items():
        Path(output_dir, table).mkdir()
        run_sql(
            f"COPY (SELECT {time_expr} AS time, {columns} FROM {table}) TO '{output_dir}/{table}/a.parquet'",
            data_dir,
        )
    return f"{output_dir}/feed_actions", f"{output_dir}/message_actions"


@pytest.mark.parametrize(
    ("time", "zone"),
    [("timezone('UTC', event_time)", "UTC"), ("event_time", "Asia/Tokyo")],
)
def test_report_requires_only_three_mapped_columns(
    spark, awkward_data, tmp_path, time, zone
):
    paths = write_source_logs(awkward_data, tmp_path, time)
    report_df = report.report_from_source_logs(
        spark, *paths, None, FEED_COLUMN_MAPPING, MESSAGE_COLUMN_MAPPING, zone=zone
    )
    assert_matches_sql(report_df, report_sql.DAILY_REPORT, awkward_data)


def test_tz_aware_timestamps_convert_to_reporting_timezone_across_dst(spark, tmp_path):
    utc_times = ["03-10 00:30", "03-30 22:00", "03-31 00:59:59.999999", "03-31 01:00"]
    timestamps = [at(time).replace(tzinfo=UTC) for time in utc_times]
    pq.write_table(
        pa.table(
            {"time": [*timestamps, None], "action": ["view"] * 5, "user_id": range(5)}
        ),
        tmp_path / "a",
    )
    feed_df = read_mapped_log(
        spark, str(tmp_path), "feed_actions", FEED_COLUMN_MAPPING, "Europe/Helsinki"
    )
    local_times = [
        "03-10 02:30",
        "03-31 00:00",
        "03-31 02:59:59.999999",
        "03-31 04:00",
        None,
    ]
    assert collect_sorted_rows(feed_df, "event_time") == [
        (at(time),) for time in local_times
    ]


def test_report_fails_when_any_file_lacks_mapped_column(spark, awkward_data, tmp_path):
    paths = write_source_logs(awkward_data, tmp_path, "timezone('UTC', event_time)")
    with pytest.raises(SchemaError, match="event_time is missing"):
        report.report_from_source_logs(spark, *paths)
    pq.write_table(
        pa.table({"action": ["view"], "user_id": [1]}), f"{paths[0]}/b.parquet"
    )
    with pytest.raises(Exception, match="time is missing"):
        report.report_from_source_logs(
            spark,
            *paths,
            str(tmp_path / "output"),
            FEED_COLUMN_MAPPING,
            MESSAGE_COLUMN_MAPPING,
        )
    assert list_data_files(tmp_path / "output") == set()
