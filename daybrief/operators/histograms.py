"""Exact order statistics without sorting a group's rows in one task.

A histogram has one row per group and distinct ``value``, with the number of observations as ``weight``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.ratios import integer_divide

# Log-scale bands have a relative width of about 0.4%, so values up to 2**63 fall into fewer than 12,000 bands.
BAND_RESOLUTION = 256


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], order_col: str = "value"
) -> DataFrame:
    """Add ``reach``, the cumulative count in ascending order, and ``total``, the group's observation count.

    Each group's distinct values are sorted in one task, which suits low-cardinality values like counts and day numbers.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reach": F.sum("weight").over(running_window),
            "total": F.sum("weight").over(full_window),
        }
    )


def percentile_position(percent: int) -> Column:
    """Return the 1-based rank of a percentile, ``ceiling(percent * total / 100)``."""
    return integer_divide(F.col("total") * percent + 99, F.lit(100))


def value_at(position: Column) -> Column:
    """Return an aggregate that selects the value at an ascending rank from ``with_cumulative_counts`` output."""
    return F.min(F.when(F.col("reach") >= position, F.col("value")))


def compute_exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute one column per named percentile, for non-negative values that may have high cardinality.

    The first pass counts observations in narrow bands and finds the band containing each target rank. Only those
    bands are then sorted. ``histogram`` is read twice, so it should be materialized.
    """
    banded = histogram.withColumn("band", F.floor(F.log1p("value") * BAND_RESOLUTION))
    band_counts = with_cumulative_counts(
        banded.groupBy(*keys, "band").agg(F.sum("weight").alias("weight")), keys, "band"
    )
    band_offset = F.col("reach") - F.col("weight")
    target_positions = (
        F.struct(
            F.lit(name).alias("name"),
            (percentile_position(percent) - band_offset).alias("position"),
        )
        for name, percent in percentiles.items()
    )
    target_bands = (
        band_counts.select(
            *keys, "band", "weight", F.inline(F.array(*target_positions))
        )
        .filter(F.col("position").between(1, F.col("weight")))
        .drop("weight")
    )
    candidates = with_cumulative_counts(
        banded.join(target_bands, [*keys, "band"]), [*keys, "name"]
    )
    agg_exprs = (
        value_at(F.when(F.col("name") == name, F.col("position"))).alias(name)
        for name in percentiles
    )
    return candidates.groupBy(*keys).agg(*agg_exprs)
