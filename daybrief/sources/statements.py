"""Run user-supplied SQL against the event logs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_statement(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views by name and run a Spark SQL statement.

    ``:name`` placeholders take their values from ``parameters``. Spark binds them as typed literals, which
    prevents SQL injection. Errors propagate to the caller.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
