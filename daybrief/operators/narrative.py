"""Text generation for the daily report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.text import format_fixed_point
from daybrief.operators.activity import SECTIONS
from daybrief.operators.comparison import METRICS

NO_DATA = "No data."
NO_VALUE = "n/a"
NO_COMPARISON = "not comparable with"
CHANGE_SENTENCE = "%s = %s, %s a week ago and %s a month ago."
DIGEST_SENTENCE = "Feed on %s: DAU = %d, views = %d, likes = %d, CTR = %s."


def format_change_sentence() -> Column:
    """Format a row of ``comparison.compute_kpi_changes`` as a sentence."""

    def format_comparison(baseline: str) -> Column:
        percent = format_fixed_point(F.col(f"{baseline}_pct"), 2)
        return F.coalesce(
            F.concat(percent, F.lit("% "), f"{baseline}_direction", F.lit(" than")),
            F.lit(NO_COMPARISON),
        )

    label = F.create_map(
        *(F.lit(text) for metric in METRICS for text in (metric.name, metric.label))
    )[F.col("metric")]
    return F.format_string(
        CHANGE_SENTENCE,
        label,
        _format_number("current_mean"),
        format_comparison("week"),
        format_comparison("month"),
    )


def build_section_texts(
    changes: DataFrame, report_date: date, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Summarize the report date's KPI changes as one ``text`` per section, including sections with no data."""
    sentences = changes.filter(F.col("report_date") == report_date).select(
        "section",
        F.struct("position", format_change_sentence().alias("words")).alias("sentence"),
    )

    def concat_sentences(section: str) -> Column:
        ordered = F.sort_array(
            F.collect_list(F.when(F.col("section") == section, F.col("sentence")))
        )
        return (
            F.when(F.size(ordered) > 0, F.array_join(ordered["words"], " "))
            .otherwise(NO_DATA)
            .alias(section)
        )

    texts = sentences.agg(*map(concat_sentences, sections)).withColumn(
        "report_date", F.lit(report_date)
    )
    return texts.unpivot("report_date", list(sections), "section", "text")


def build_digest_text(daily_kpis: DataFrame, report_date: date) -> DataFrame:
    """Format the report date's row of ``kpis.compute_daily_feed_kpis`` as a single ``text``."""
    sentence = F.format_string(
        DIGEST_SENTENCE,
        F.lit(str(report_date)),
        "dau",
        "views",
        "likes",
        _format_number("ctr"),
    )
    return daily_kpis.filter(F.col("event_date") == report_date).agg(
        F.lit(report_date).alias("report_date"),
        F.coalesce(F.max(sentence), F.lit(NO_DATA)).alias("text"),
    )


def _format_number(column: str) -> Column:
    return F.coalesce(format_fixed_point(F.col(column), 2), F.lit(NO_VALUE))
