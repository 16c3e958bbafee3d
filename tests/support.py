"""Shared test helpers for writing small Parquet tables and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daybrief.operators.skew import HOT_KEY_ROWS_SETTING
from daybrief.sources.schemas import TABLES

# Exercise the large-data code paths on small tables: disable auto-broadcast joins and salt hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 5,
}

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def sample_data(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(value: str | datetime | None) -> datetime | None:
    """Parse ``MM-DD HH:MM[:SS[.ffffff]]`` as a timestamp in 2024. Non-strings are returned unchanged."""
    return datetime.fromisoformat(f"2024-{value}") if isinstance(value, str) else value


def action(user, action_type, event_time, post_id=1, loaded=None) -> tuple:
    """Build a ``feed_actions`` row. The load time defaults to the event time."""
    return (
        user,
        post_id,
        action_type,
        at(event_time),
        at(loaded or event_time or "04-01 00:00"),
    )


def message(sender, receiver, event_time, loaded=None) -> tuple:
    """Build a ``message_actions`` row. The load time defaults to the event time."""
    return sender, receiver, at(event_time), at(loaded or event_time or "04-01 00:00")


def account(
    user,
    registered=None,
    os_name="ios",
    channel="ads",
    country="Velmora",
    zone="UTC",
    group=0,
) -> tuple:
    """Build an ``app_users`` row."""
    return user, at(registered), os_name, channel, country, zone, group


def add_file(data_dir: Path | str, table: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet file to a table in ``data_dir``."""
    schema = to_arrow_schema(TABLES[table])
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    file_name = f"part-{len(list(path.iterdir())):03}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / f"_{file_name}")
    Path(path, f"_{file_name}").rename(path / file_name)


def write_tables(data_dir: Path | str, **tables: Iterable[tuple]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in TABLES:
        add_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in (
        [*TABLES, "pages"] if Path(data_dir, "pages.parquet").exists() else TABLES
    ):
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring floating-point noise."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    result = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    expected = sort_rows(result.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return len(actual)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Calls the JVM because capturing ``explain`` output is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_plans(spark: SparkSession) -> Callable[[], list[str]]:
    """Return a callable listing the final physical plans executed by any session after this call, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def count_executions() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(600_000)
        return status_store.executionsCount()

    def get_plans() -> list[str]:
        executions = status_store.executionsList(
            initial_count, max(count_executions() - initial_count, 1)
        )
        return [
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        ]

    initial_count = count_executions()
    return get_plans


def session_with(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def list_data_files(directory: Path | str) -> set[Path]:
    """List data files under ``directory`` recursively. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*"))
