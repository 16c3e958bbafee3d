"""Jobs that build the daily report and its components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.dates import dates_between, window_start
from daybrief.operators import cohorts, comparison, kpis, narrative, report
from daybrief.operators.activity import FEED, MESSENGER, union_sections
from daybrief.operators.comparison import FEED_METRICS, MESSENGER_METRICS, Metric
from daybrief.plans.defaults import REPORT_DATE
from daybrief.plans.operations import cohorts_from_first_seen
from daybrief.sources.mapped import read_mapped_log
from daybrief.sources.tables import Tables
from daybrief.sources.tsv import publish_tsv
from daybrief.storage.partitions import publish_dates
from daybrief.storage.workspace import output_folder

DIGEST_DAYS = 7
_CHANGE_COLUMNS = ("current_mean", "week_mean", "month_mean", "week_pct", "month_pct")


def daily_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
    first_seen_in: str | None = None,
) -> DataFrame:
    """Publish the report for one date: two charts, two text summaries and two retention heatmaps.

    All six items are written in a single partition overwrite, so the job is safe to retry or rerun. Retention counts
    events up to ``run_time``, which defaults to the report's due time. Identifying new users requires a full history
    scan unless ``first_seen_in`` points to the ``output`` of ``update_first_seen``.
    """
    items = report_items(spark, data_dir, report_date, run_time, first_seen_in)
    return publish_dates(
        items,
        output_folder(spark, output, "daily_report"),
        [report_date],
        report.ROW_ORDER,
    )


def report_items(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
    first_seen_in: str | None = None,
) -> DataFrame:
    """Preview one date's report without publishing it."""
    cohort_counts = _get_recent_cohorts(
        spark, data_dir, report_date, run_time, first_seen_in
    )
    return report.build_report_items(
        _build_period_summary(spark, data_dir, report_date), cohort_counts, report_date
    )


def report_from_source_logs(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    output: str | None = None,
    feed_columns: Mapping[str, str] | None = None,
    message_columns: Mapping[str, str] | None = None,
    report_date: date = REPORT_DATE,
    zone: str = "UTC",
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the daily report directly from Parquet logs in their source schema.

    Only ``user_id``, ``action`` or ``receiver_id``, and ``event_time`` are required. The mappings give the source
    column names where they differ. Timezone-aware timestamps are converted to ``zone``, which also applies to
    ``run_time``.
    """
    feed = read_mapped_log(spark, feed_path, "feed_actions", feed_columns or {}, zone)
    messages = read_mapped_log(
        spark, messages_path, "message_actions", message_columns or {}, zone
    )
    summary = comparison.build_period_summary(feed, messages, report_date, report_date)
    cohort_counts = union_sections(
        *(
            cohorts.recent_cohorts(log, report_date, run_time)
            for log in (feed, messages)
        )
    )
    folder = output_folder(spark, output, "report_from_source_logs")
    return publish_dates(
        report.build_report_items(summary, cohort_counts, report_date),
        folder,
        [report_date],
        report.ROW_ORDER,
    )


def report_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish one date's report and return a manifest of its items and row counts for downstream delivery."""
    published = daily_report(spark, data_dir, output, report_date)
    return published.groupBy("report_date", "position", "section", "kind").agg(
        F.count("*").alias("row_count")
    )


def hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Export the eleven hourly KPIs for the report date, a week earlier and a month earlier as TSV."""
    summary = _build_period_summary(spark, data_dir, report_date).drop("report_date")
    return publish_tsv(
        summary, output_folder(spark, output, f"hourly_summary/{report_date}")
    )


def feed_comparison(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the four hourly feed KPIs on the report date with a week and a month earlier."""
    return comparison.pivot_series(
        _build_period_summary(spark, data_dir, report_date), FEED_METRICS
    ).drop("report_date")


def messenger_comparison(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare the three hourly messenger KPIs on the report date with a week and a month earlier."""
    return comparison.pivot_series(
        _build_period_summary(spark, data_dir, report_date), MESSENGER_METRICS
    ).drop("report_date")


def feed_kpi_changes(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each feed KPI's hourly mean with its week-over-week and month-over-month percent change."""
    return _select_change_columns(_changes(spark, data_dir, report_date, FEED_METRICS))


def messenger_kpi_changes(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each messenger KPI's hourly mean with its week-over-week and month-over-month percent change."""
    return _select_change_columns(
        _changes(spark, data_dir, report_date, MESSENGER_METRICS)
    )


def feed_narrative(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the report's text summary of feed KPI changes."""
    changes = _changes(spark, data_dir, report_date, FEED_METRICS)
    return narrative.build_section_texts(changes, report_date, [FEED]).drop("section")


def messenger_narrative(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the report's text summary of messenger KPI changes."""
    changes = _changes(spark, data_dir, report_date, MESSENGER_METRICS)
    return narrative.build_section_texts(changes, report_date, [MESSENGER]).drop(
        "section"
    )


def kpi_chart_series(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the data points for the report's twelve feed and nine messenger chart series."""
    values = comparison.align_series_values(
        _build_period_summary(spark, data_dir, report_date)
    )
    return comparison.build_chart_series(values).drop("report_date")


def retention_heatmap(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return the value, label and shade of each cell in the report's two retention heatmaps."""
    return report.build_retention_heatmaps(
        _get_recent_cohorts(spark, data_dir, report_date, run_time, None)
    )


def daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Publish the daily feed digest: DAU (distinct users per day), views, likes and CTR for seven days.

    Writes the daily rows to the ``series`` table and returns them. Also writes a one-sentence summary of the report
    date to ``text``.
    """
    folder = output_folder(spark, output, "daily_kpis")
    feed_kpis = kpis.compute_daily_feed_kpis(
        Tables(spark, data_dir).feed,
        window_start(report_date, DIGEST_DAYS),
        report_date,
    )
    series = publish_dates(
        feed_kpis.withColumn("report_date", F.lit(report_date)),
        f"{folder}/series",
        [report_date],
    )
    publish_dates(
        narrative.build_digest_text(series, report_date),
        f"{folder}/text",
        [report_date],
    )
    return series.drop("report_date")


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date = REPORT_DATE,
) -> DataFrame:
    """Backfill KPI changes for a range of report dates in one pass. Defaults to month to date."""
    tables = Tables(spark, data_dir)
    first_date = first_date or last_date.replace(day=1)
    summary = comparison.build_period_summary(
        tables.feed, tables.messages, first_date, last_date
    )
    changes = comparison.compute_kpi_changes(comparison.align_series_values(summary))
    backfill = changes.select(
        "report_date", "section", "metric", "aligned_hours", *_CHANGE_COLUMNS
    )
    return publish_dates(
        backfill,
        output_folder(spark, output, "report_backfill"),
        dates_between(first_date, last_date),
    )


def _build_period_summary(
    spark: SparkSession, data_dir: str, report_date: date
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return comparison.build_period_summary(
        tables.feed, tables.messages, report_date, report_date
    )


def _get_recent_cohorts(
    spark: SparkSession,
    data_dir: str,
    report_date: date,
    run_time: datetime | None,
    first_seen_in: str | None,
) -> DataFrame:
    if first_seen_in:
        return cohorts_from_first_seen(
            spark, data_dir, first_seen_in, report_date, run_time
        )
    return Tables(spark, data_dir).per_section(
        cohorts.recent_cohorts, report_date, run_time
    )


def _changes(
    spark: SparkSession, data_dir: str, report_date: date, metrics: Sequence[Metric]
) -> DataFrame:
    return comparison.compute_kpi_changes(
        comparison.align_series_values(
            _build_period_summary(spark, data_dir, report_date), metrics
        )
    )


def _select_change_columns(changes: DataFrame) -> DataFrame:
    return changes.select(
        "position", "metric", *_CHANGE_COLUMNS, "week_direction", "month_direction"
    )
