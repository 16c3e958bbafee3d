"""Locale-independent labels and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def segment_label(column: str) -> Column:
    """Trim and lowercase a free-form attribute, mapping null or blank values to ``unknown``."""
    return F.coalesce(
        F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit(UNKNOWN)
    ).alias(column)


def direction(change: Column) -> Column:
    """Return ``more`` for a positive change, ``less`` for a zero or negative one, and null for null."""
    return F.when(change > 0, "more").when(change <= 0, "less")


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places, no thousands separator and no negative zero."""
    return value.cast(f"decimal(30,{scale})").cast("string")


def format_percent(share: Column) -> Column:
    """Format a share as a percentage with one decimal place. Null becomes an empty string."""
    return F.coalesce(
        F.concat(format_fixed_point(share * 100, 1), F.lit("%")), F.lit("")
    )
