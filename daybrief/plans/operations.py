"""Operational jobs: data quality checks, outage detection, run auditing and incremental merges of late data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.dates import DAY, WEEK, get_due_time, start_of_day, window_start
from daybrief.functions.counts import sum_columns
from daybrief.operators import cohorts, erasure, kpis, quality, runs
from daybrief.operators.activity import (
    FEED,
    MESSENGER,
    filter_valid_events,
    union_sections,
    filter_by_load_time,
)
from daybrief.plans.defaults import HISTORY_DAYS, REPORT_DATE
from daybrief.sources.tables import Tables, quarantine_path, table_path
from daybrief.storage.loads import LoadError, LoadHistory
from daybrief.storage.partitions import publish_dates, rewrite_dates
from daybrief.storage.workspace import materialize, output_folder
from daybrief.streaming.first_seen import FirstSeen
from daybrief.streaming.hourly import FeedHours
from daybrief.streaming.live_table import LiveTable


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both logs by day for nulls, duplicates, rows that arrived too late for their report, and unknown users."""
    tables = Tables(spark, data_dir)
    return quality.daily_audit(tables.events, tables.users)


def hourly_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Find outages (consecutive empty hours in a log) and count the other log's rows the report drops as a result."""
    tables = Tables(spark, data_dir)
    return quality.coverage_gaps(
        tables.feed,
        tables.messages,
        window_start(report_date, history_days),
        report_date,
    )


def missed_report_dates(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return the dates without a successful report run, with their daily feed KPIs."""
    tables = Tables(spark, data_dir)
    return runs.find_missed_dates(
        tables.runs, tables.feed, window_start(report_date, history_days), report_date
    )


def run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each run covered, comparing the counts at run time with the final counts after late data."""
    tables = Tables(spark, data_dir)
    return runs.build_run_snapshots(tables.runs, tables.events)


def publish_hourly_edition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    edition: int = 1,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Publish an edition of one date's hourly feed KPIs, from all rows or those loaded before ``loaded_before``.

    Only that date's partition is overwritten. The previous edition stays readable if the job fails.
    """
    feed = Tables(spark, data_dir).feed.filter(F.col("event_date") == report_date)
    hourly_kpis = kpis.feed_hourly(
        filter_by_load_time(feed, None, loaded_before)
    ).select(
        F.lit(report_date).alias("report_date"),
        F.hour("event_hour").alias("hour"),
        F.lit(edition).alias("edition"),
        "feed_users",
        "views",
        "likes",
    )
    return publish_dates(
        hourly_kpis, output_folder(spark, output, "hourly_editions"), [report_date]
    )


def update_first_seen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: int | None = None,
    loaded_from: datetime | None = None,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Merge newly loaded rows into the table of users' first-seen and last-seen dates.

    By default, the batch is all rows loaded since the last run. A batch number and load time range may also be given.
    Replaying a batch is a no-op; a batch that leaves a gap, overlaps another or reuses a number raises an error.
    """
    table = _get_first_seen_table(spark, output)
    _merge_batch(
        table,
        LoadHistory(table.users),
        Tables(spark, data_dir).events,
        batch,
        loaded_from,
        loaded_before,
    )
    return table.read()


def cohorts_from_first_seen(
    spark: SparkSession,
    data_dir: str,
    first_seen_in: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute the report's cohorts from the first-seen table and only the most recent days of the logs.

    ``first_seen_in`` is the ``output`` of ``update_first_seen``. If omitted, the table is built from the full history.
    Update the table just before the report: a stale table would count returning users as new, so it raises an error.
    """
    tables = Tables(spark, data_dir)
    first_seen = _get_first_seen_table(spark, first_seen_in)
    if first_seen_in is None:
        first_seen.merge(tables.events, 1)
    elif first_seen.users.last_batch() is None:
        raise FileNotFoundError(
            f"no first-seen table in {first_seen_in}; without one, every user would look new"
        )
    else:
        _validate_watermark(
            LoadHistory(first_seen.users).reach(), tables.events, report_date
        )

    def count_cohorts(log: DataFrame, section: str) -> DataFrame:
        recent = cohorts.build_incremental_cohort_input(
            log, first_seen.read().filter(F.col("section") == section), report_date
        )
        return cohorts.recent_cohorts(recent, report_date, run_time)

    return union_sections(
        count_cohorts(tables.feed, FEED), count_cohorts(tables.messages, MESSENGER)
    )


def update_hourly_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: int | None = None,
    loaded_from: datetime | None = None,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Merge newly loaded feed rows into the hourly KPI table, with the same batch semantics as ``update_first_seen``.

    Only the affected hours are recomputed. Returns each hour with its merge result from the latest batch.
    """
    table = FeedHours(spark, output_folder(spark, output, "hourly_kpis"))
    _merge_batch(
        table,
        LoadHistory(table.hours),
        Tables(spark, data_dir).feed,
        batch,
        loaded_from,
        loaded_before,
    )
    merged = table.last_merge()
    return merged.select(
        "event_hour",
        "feed_users",
        "likes",
        "views",
        "ctr",
        "merge_result",
        "users_before",
    )


def hourly_kpis_late_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    first_load_before: datetime | None = None,
) -> DataFrame:
    """Write hourly feed KPIs from an initial load, merge in late-arriving rows, and return the merge results.

    By default, the initial load ends at the due time of the report from a week earlier. Each of the two loads is
    applied once, so reruns on the same log are idempotent. Use ``update_hourly_kpis`` for a log that is still growing.
    """
    cutoff = first_load_before or get_due_time(report_date - WEEK)
    folder = output_folder(
        spark, output, f"hourly_kpis_late_merge/{cutoff:%Y-%m-%dT%H%M%S}"
    )
    update_hourly_kpis(spark, data_dir, folder, 1, loaded_before=cutoff)
    return update_hourly_kpis(spark, data_dir, folder, 2, loaded_from=cutoff)


def erase_deleted_accounts(
    spark: SparkSession,
    accounts_in: str,
    logs_in: str,
    first_seen_in: str | None = None,
) -> DataFrame:
    """Erase accounts that no longer exist from the loaded logs and the first-seen table, and return a receipt.

    An id is deleted if the ``app_users`` of the data folder ``accounts_in`` lacks it. ``logs_in`` and ``first_seen_in``
    are the ``output`` of ``load_event_logs`` and of ``update_first_seen``. A deleted user's rows go; messages to them
    stay, without a receiver. Only the dates concerned are rewritten, and earlier snapshots are voided. After a stop,
    run this again before any other job on these tables; the receipt then counts what was still to do.
    """
    users = Tables(spark, accounts_in).users
    folder = output_folder(spark, logs_in, "event_logs")
    tables = Tables(spark, folder)
    deleted_refs = materialize(
        erasure.find_deleted_accounts(tables.per_section(erasure.named_accounts), users)
    )
    deleted_ids = materialize(deleted_refs.select("user_id").distinct())
    feed_removals = erasure.count_pending_removals(
        deleted_refs.filter(F.col("section") == FEED)
    )
    changes = materialize(
        union_sections(
            feed_removals, erasure.count_pending_changes(tables.messages, deleted_ids)
        )
    )
    affected_partitions = (
        changes.select("section", F.col("event_date").cast("string"))
        .distinct()
        .collect()
    )
    for section, table_name in ((FEED, "feed_actions"), (MESSENGER, "message_actions")):
        dates = [
            row.event_date for row in affected_partitions if row.section == section
        ]
        for path in (
            table_path(folder, table_name),
            quarantine_path(folder, table_name),
        ):
            rewrite_dates(
                spark,
                path,
                dates,
                lambda rows: erasure.apply_erasure(rows, deleted_ids),
            )
    if first_seen_in:
        _get_first_seen_table(spark, first_seen_in).users.rewrite(
            lambda rows: rows.join(users, "user_id", "semi")
        )

    remaining = erasure.summarize_remaining_events(Tables(spark, folder).events)
    agg_exprs = sum_columns(
        "rows_removed", "receivers_cleared", "rows_kept", "users_kept", "receivers_kept"
    )
    return (
        changes.unionByName(remaining, allowMissingColumns=True)
        .groupBy("section", "load_date")
        .agg(*agg_exprs)
    )


def _get_first_seen_table(spark: SparkSession, output: str | None) -> FirstSeen:
    return FirstSeen(spark, output_folder(spark, output, "first_seen_users"))


def _merge_batch(
    table: LiveTable,
    history: LoadHistory,
    rows: DataFrame,
    batch: int | None,
    start: datetime | None,
    end: datetime | None,
) -> None:
    if load := history.begin(rows, batch, start, end):
        table.merge(
            filter_by_load_time(rows, load.loaded_from, load.loaded_before), load.number
        )


def _validate_watermark(
    reach: datetime | None, events: DataFrame, report_date: date
) -> None:
    """Raise ``LoadError`` if the first-seen table's watermark, ``reach``, is missing or stale.

    A watermark after the report date is always valid. An earlier one must not precede the first cohort date, and no
    events from before that date may have been loaded since the watermark.
    """
    first_cohort = window_start(report_date, cohorts.COHORT_DAYS)
    if reach is None or reach < start_of_day(first_cohort):
        raise LoadError(
            f"the first-seen table ends at {reach}, before the cohort of {first_cohort}; update it first"
        )
    if reach < start_of_day(report_date + DAY):
        if not filter_by_load_time(
            filter_valid_events(events, until=first_cohort - DAY), reach, None
        ).isEmpty():
            raise LoadError(
                f"events before {first_cohort} were loaded after the first-seen table's end at {reach}"
            )
