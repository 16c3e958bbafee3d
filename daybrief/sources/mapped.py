"""Read event logs with source-specific column names, a reduced column set and possibly timezone-aware timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from daybrief.functions.time import to_local_time
from daybrief.sources.schemas import TABLES, check_schema, read_parquet_strict

# Columns the report requires from each event log.
REPORT_COLUMNS = {
    "feed_actions": ("user_id", "action", "event_time"),
    "message_actions": ("user_id", "receiver_id", "event_time"),
}


def map_log_columns(
    df: DataFrame, table: str, column_map: Mapping[str, str], tz: str = "UTC"
) -> DataFrame:
    """Map a log to the report operators' schema. ``column_map`` maps canonical names to source names that differ.

    Timezone-aware timestamps are converted to local time in ``tz``. Naive timestamps are left unchanged.
    """
    source_schema = _source_schema(df.schema, table, column_map)
    log_df = df.select(*(f"`{name}`" for name in source_schema.names)).toDF(
        *REPORT_COLUMNS[table]
    )
    if log_df.schema["event_time"].dataType == TimestampType():
        log_df = log_df.withColumn("event_time", to_local_time(F.col("event_time"), tz))
    return log_df.withColumn("event_date", F.col("event_time").cast("date"))


def read_mapped_log(
    spark: SparkSession, path: str, table: str, column_map: Mapping[str, str], tz: str
) -> DataFrame:
    """Read Parquet via ``map_log_columns``. Queries fail if a column they read is missing or mistyped in any file."""
    source_schema = _source_schema(spark.read.parquet(path).schema, table, column_map)
    df = read_parquet_strict(
        lambda location, schema: spark.read.schema(schema).parquet(location),
        path,
        source_schema,
    )
    return map_log_columns(df, table, column_map, tz)


def _source_schema(
    actual_schema: StructType, table: str, column_map: Mapping[str, str]
) -> StructType:
    if unknown_columns := column_map.keys() - REPORT_COLUMNS[table]:
        raise ValueError(
            f"the report reads no column {', '.join(sorted(unknown_columns))} of {table}"
        )
    column_types = {
        name: TABLES[table][name].dataType for name in REPORT_COLUMNS[table]
    }
    time_column = column_map.get("event_time", "event_time")
    if (
        time_column in actual_schema.names
        and actual_schema[time_column].dataType == TimestampType()
    ):
        column_types["event_time"] = TimestampType()
    source_schema = StructType(
        [
            StructField(column_map.get(name, name), dtype)
            for name, dtype in column_types.items()
        ]
    )
    check_schema(actual_schema, source_schema, table)
    return source_schema
