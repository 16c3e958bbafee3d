"""The declared schemas of the input tables. All times are wall-clock times in UTC."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# For each type, a value that no real row holds. It is what a file without the column is made to read as.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9187201950435737471L",
    "int": "-2139062143",
    "string": "'absent-8e3f1c5a'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01.234567'",
    "timestamp": "TIMESTAMP_LTZ '9876-05-04 03:02:01.234567Z'",
}


class SchemaError(ValueError):
    """A table lacks a declared column or holds it with another type."""


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_NUMBER = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()

FEED_ACTIONS = _schema(
    user_id=_ID, post_id=_ID, action=_TEXT, event_time=_TIME, loaded_at=_TIME
)
MESSAGE_ACTIONS = _schema(
    user_id=_ID, receiver_id=_ID, event_time=_TIME, loaded_at=_TIME
)
APP_USERS = _schema(
    user_id=_ID,
    registered_at=_TIME,
    os=_TEXT,
    channel=_TEXT,
    country=_TEXT,
    time_zone=_TEXT,
    exp_group=_NUMBER,
)
FEED_POSTS = _schema(post_id=_ID, published_at=_TIME, topic=_TEXT, title=_TEXT)
ACTION_EXPORTS = _schema(export_id=_ID, section=_TEXT, fetched_at=_TIME, body=_TEXT)
REPORT_RUNS = _schema(
    run_id=_ID, scheduled_at=_TIME, attempt=_NUMBER, started_at=_TIME, outcome=_TEXT
)

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "app_users": APP_USERS,
    "feed_posts": FEED_POSTS,
    "action_exports": ACTION_EXPORTS,
    "report_runs": REPORT_RUNS,
}


def check_schema(found: StructType, declared: StructType, table: str) -> None:
    """Raise a ``SchemaError`` that names every missing or mistyped column. Further columns are allowed."""
    types = {field.name: field.dataType for field in found}
    problems = []
    for field in declared:
        if field.name not in types:
            problems.append(f"{field.name} is missing")
        elif types[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaError(f"{table}: {'; '.join(problems)}")


def read_parquet_strict(
    load: Callable[[str, StructType], DataFrame],
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Load Parquet files so that a query fails if it needs a ``required`` column from a file that lacks it.

    Left alone, the reader fails on a column of another type but fills a missing one with nulls. Here it fills in a
    marker, which raises. The check thus runs in the scan itself, on just the files and columns that are read.
    """
    markers = {
        name: _MISSING_COLUMN_SENTINELS[schema[name].dataType.simpleString()]
        for name in required or schema.names
    }
    defaults = {name: {"EXISTS_DEFAULT": marker} for name, marker in markers.items()}
    rows = load(
        path,
        StructType(
            [
                StructField(f.name, f.dataType, metadata=defaults.get(f.name))
                for f in schema
            ]
        ),
    )

    def checked(name: str) -> str:
        failure = f"raise_error(concat({f'column {name} is missing in '!r}, _metadata.file_path))"
        return (
            f"if(`{name}` = {markers[name]}, {failure}, `{name}`) AS `{name}`"
            if name in markers
            else f"`{name}`"
        )

    return rows.selectExpr(*map(checked, rows.columns))
