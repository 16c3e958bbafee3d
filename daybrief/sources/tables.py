"""Batch and streaming readers for the app's Parquet tables, with schema validation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from daybrief.operators.activity import union_sections
from daybrief.sources.schemas import TABLES, check_schema, read_parquet_strict
from daybrief.storage import files

# Micro-batch size limit for a stream that is processing a backlog.
BYTES_PER_BATCH = 256 << 30

# By default Spark skips files over a week older than the newest one, which would drop backfilled files.
_UNLIMITED_FILE_AGE = "3650000d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{table}.parquet"


def quarantine_path(data_dir: str, table: str) -> str:
    """Return the path of the rows quarantined at load time for a missing user or timestamp."""
    return f"{data_dir}/quarantine/{table}"


def to_event_log(df: DataFrame, table: str) -> DataFrame:
    """Validate a ``feed_actions`` or ``message_actions`` DataFrame and convert it to the operators' input schema.

    The result has the declared columns plus ``event_date``, which operators filter on. Sources partitioned by that
    column get partition pruning; otherwise the filter is pushed down to the scan as a timestamp range.
    """
    expected_schema = TABLES[table]
    check_schema(df.schema, expected_schema, table)
    date_column = "event_date" if "event_date" in df.columns else "event_time"
    return df.selectExpr(
        *expected_schema.names, f"CAST({date_column} AS DATE) AS event_date"
    )


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables in a data directory, each stored as a ``<name>.parquet`` file or directory.

    One file's schema is validated on first use, and every other file by the task that reads it. A log is unioned
    with its quarantined rows, if any, so every job produces the same results as on the raw log.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def feed(self) -> DataFrame:
        """The feed log: one row per action on a post."""
        return to_event_log(self.read("feed_actions"), "feed_actions")

    @cached_property
    def messages(self) -> DataFrame:
        """The messenger log: one row per message; ``user_id`` is the sender."""
        return to_event_log(self.read("message_actions"), "message_actions")

    @cached_property
    def events(self) -> DataFrame:
        """The union of both logs, with ``section`` identifying the source."""
        return union_sections(self.feed, self.messages)

    @cached_property
    def users(self) -> DataFrame:
        """The users table: one row per account."""
        return self.read("app_users")

    @cached_property
    def posts(self) -> DataFrame:
        """The post catalogue, which may contain multiple rows per post."""
        return self.read("feed_posts")

    @cached_property
    def exports(self) -> DataFrame:
        """Raw TSV responses from an external event store."""
        return self.read("action_exports")

    @cached_property
    def runs(self) -> DataFrame:
        """The scheduler log: one row per daily report attempt."""
        return self.read("report_runs")

    def per_section(
        self, operator: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        """Apply an operator to each log and union the results, with ``section`` identifying the source.

        This is up to twice as fast as grouping ``events`` by section: each log is aggregated within its own scan.
        """
        return union_sections(
            operator(self.feed, *args), operator(self.messages, *args)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._open(
            table, lambda path, schema: self.spark.read.schema(schema).parquet(path)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an event log as a file stream, picking up new files regardless of their modification time."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )

        def load_stream(path: str, schema: StructType) -> DataFrame:
            if files.is_file(self.spark, path):
                # File streams require a directory or a glob, so match a single file with a glob.
                path = table_path(self.folder, "{" + table + "}")
            return (
                self.spark.readStream.schema(schema)
                .options(maxFileAge=_UNLIMITED_FILE_AGE, **limit)
                .parquet(path)
            )

        return to_event_log(self._open(table, load_stream), table)

    def _open(
        self, table: str, load: Callable[[str, StructType], DataFrame]
    ) -> DataFrame:
        schema = TABLES[table]
        path = table_path(self.folder, table)
        quarantine_dir = quarantine_path(self.folder, table)
        if sample_file := files.first_data_file(self.spark, path):
            check_schema(_read_file_schema(self.spark, sample_file), schema, path)
        if files.is_file(self.spark, path):
            return load(path, schema)
        if not files.exists(self.spark, quarantine_dir):
            return read_parquet_strict(load, path, schema)
        schema_with_date = StructType([*schema, StructField("event_date", DateType())])
        return read_parquet_strict(load, path, schema_with_date, schema.names).union(
            read_parquet_strict(load, quarantine_dir, schema_with_date, schema.names)
        )


@lru_cache(maxsize=64)
def _read_file_schema(spark: SparkSession, file: files.DataFile) -> StructType:
    """Read a file's schema. This triggers a Spark job, so the result is cached until the file changes."""
    return spark.read.parquet(file.path).schema
