"""Base aggregations for views, likes and messages, from which all KPIs are derived."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def is_action(*actions: str) -> Column:
    """Check whether a feed row's action is one of ``actions``. Matching is case- and whitespace-sensitive."""
    return F.col("action").isin(*actions)


def count_views() -> Column:
    """Count views with a non-null ``user_id``, aliased as ``views``."""
    return F.expr(f"count(if(action = '{VIEW}', user_id, NULL)) AS views")


def count_likes() -> Column:
    """Count likes with a non-null ``user_id``, aliased as ``likes``."""
    return F.expr(f"count(if(action = '{LIKE}', user_id, NULL)) AS likes")


def count_messages() -> Column:
    """Count rows with a non-null ``receiver_id``, aliased as ``messages``."""
    return F.count("receiver_id").alias("messages")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and coalescing a null result to 0."""
    return [F.expr(f"coalesce(sum(`{column}`), 0) AS `{column}`") for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
