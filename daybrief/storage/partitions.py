"""Write helpers for partitioned tables, where a write overwrites only its target partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.storage import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the whole table at ``path``, optionally partitioned by ``partition_cols``, and read it back."""
    df.write.partitionBy(*partition_cols).mode("overwrite").option(
        "partitionOverwriteMode", "STATIC"
    ).parquet(path)
    return _read_stored_table(df, path)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` and read back the whole table.

    Spark stages the files and commits them once every task has succeeded, so a failed write leaves the table
    unchanged. Rebalancing splits a large partition across many tasks and writes a small one as a single file.
    """
    write_partitions(df, path, *partition_cols)
    return _read_stored_table(df, path)


def write_partitions(
    df: DataFrame, path: str, *partition_cols: str, order: Sequence[str] = ()
) -> None:
    """Like ``replace_partitions``, but without reading back, for tables too large to list after each write."""
    writer = (
        df.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, *order)
        .write.partitionBy(*partition_cols)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(path)


def publish_dates(
    df: DataFrame, path: str, report_dates: Iterable[date], order: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the given report date partitions with ``df``, sorted by ``order``, and read them back.

    A requested date with no rows in ``df`` is truncated. All other partitions are unchanged.
    """
    report_dates = list(report_dates)
    in_range = F.col("report_date").isin(report_dates)
    return replace_dates(
        df.filter(in_range), path, "report_date", report_dates, order
    ).filter(in_range)


def replace_dates(
    df: DataFrame,
    path: str,
    date_col: str,
    dates: Iterable[date | str | None],
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``replace_partitions``, but also truncate any partition in ``dates`` that has no rows in ``df``."""
    spark = df.sparkSession
    file_glob = (
        date_col + "={" + ",".join(str(day or _NULL_PARTITION) for day in dates) + "}/*"
    )

    existing_files = files.glob_paths(spark, path, file_glob)
    write_partitions(df, path, date_col, order=order)
    # Every write generates new file names, so a remaining old file means its partition received no rows.
    stale_files = existing_files and existing_files & files.glob_paths(
        spark, path, file_glob
    )
    for partition_dir in {file_path.partition("/")[0] for file_path in stale_files}:
        df.drop(date_col).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_dir}"
        )
    return _read_stored_table(df, path)


def rewrite_dates(
    spark: SparkSession,
    path: str,
    dates: Sequence[str | None],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given event date partitions with ``transform``, which must be idempotent.

    The table is both source and target, so the new rows go to a staging table first. If an earlier call was
    interrupted while swapping a partition, that partition is restored from staging.
    """
    staging_path = f"{path}_rewritten"
    partition_dir = F.expr(
        f"'event_date=' || nvl(string(event_date), '{_NULL_PARTITION}')"
    )
    if files.exists(spark, f"{staging_path}/_SUCCESS"):
        missing_df = spark.read.parquet(staging_path).filter(
            ~partition_dir.isin(files.glob_paths(spark, path, "event_date=*"))
        )
        write_partitions(missing_df, path, "event_date")
    if dates and files.first_data_file(spark, path):
        df = spark.read.parquet(path).withColumn(
            "event_date", F.col("event_date").cast("date")
        )
        partition_filter = partition_dir.isin(
            [f"event_date={day or _NULL_PARTITION}" for day in dates]
        )
        staged_df = replace_table(transform(df.filter(partition_filter)), staging_path)
        replace_dates(staged_df, path, "event_date", dates)
        replace_table(df.limit(0), staging_path)


def _read_stored_table(df: DataFrame, path: str) -> DataFrame:
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_cols)
