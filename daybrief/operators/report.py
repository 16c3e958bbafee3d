"""The daily report: two charts, two texts and two retention heatmaps, as rows of one table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.operators import cohorts, comparison
from daybrief.operators.narrative import build_section_texts

# Report items in display order.
ITEMS = (
    "feed chart",
    "feed text",
    "messenger chart",
    "messenger text",
    "feed heatmap",
    "messenger heatmap",
)
ROW_ORDER = ("position", "panel", "series", "x")


def build_retention_heatmaps(cohort_counts: DataFrame) -> DataFrame:
    """Build the cells of both heatmaps from the per-section output of ``cohorts.recent_cohorts``."""
    keys = ["section"]
    return cohorts.build_heatmap_cells(
        cohorts.build_retention_matrix(cohort_counts, keys=keys), keys
    )


def build_report_items(
    summary: DataFrame, cohort_counts: DataFrame, report_date: date
) -> DataFrame:
    """Return one row per chart point, text and heatmap cell; ``position`` is the display order of its item.

    The inputs are the date's ``comparison.build_period_summary`` and per-section ``cohorts.recent_cohorts``.
    Charts and texts reuse the same shuffles, so each input is computed only once.
    """
    series_values = comparison.align_series_values(summary)
    charts = comparison.build_chart_series(series_values).selectExpr(
        "section", "'chart' AS kind", "metric AS panel", "series", "hour AS x", "value"
    )
    texts = build_section_texts(
        comparison.compute_kpi_changes(series_values), report_date
    ).selectExpr(
        "section",
        "'text' AS kind",
        "'summary' AS panel",
        "'current' AS series",
        "0 AS x",
        "text",
    )
    heatmaps = build_retention_heatmaps(cohort_counts).selectExpr(
        "section",
        "'heatmap' AS kind",
        "'retention' AS panel",
        "CAST(cohort_date AS STRING) AS series",
        "period AS x",
        "retention AS value",
        "label AS text",
    )
    items = charts.unionByName(texts, allowMissingColumns=True).unionByName(heatmaps)
    position = F.array_position(
        F.lit(list(ITEMS)), F.concat_ws(" ", "section", "kind")
    ).cast("int")
    return items.select(
        F.lit(report_date).alias("report_date"), position.alias("position"), "*"
    )
