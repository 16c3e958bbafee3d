"""Joins for skewed data, where one key, such as a pinned post or a support account, has a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The hot key threshold is one task's share of the rows, clamped between MIN_HOT_KEY_ROWS and HOT_KEY_ROWS.
# The session config overrides HOT_KEY_ROWS.
MIN_HOT_KEY_ROWS = 200
HOT_KEY_ROWS = 500_000
HOT_KEY_ROWS_SETTING = "spark.daybrief.hotKeyRows"

# Only the most frequent keys are salted, up to this many per shuffle partition. Any remaining key then has less than
# an eighth of an average task's rows, regardless of data size, and is joined without salting.
HOT_KEYS_PER_TASK = 8

# Salts are hash-partitioned, so too few of them would be distributed unevenly.
MIN_SALTS = 128

# Approximate maximum number of rows sorted per task in a large join. The session config overrides it.
JOIN_TASK_ROWS = 500_000
JOIN_TASK_ROWS_SETTING = "spark.daybrief.joinTaskRows"


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's size, as Spark knows it, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, possibly including null, that have too many rows for one task."""
    return _collect_key_stats(df, key)[0]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting ``hot_keys`` across all tasks and replicating their lookup rows.

    The salt is a hash of the row and its input partition id. This also spreads large groups of exact duplicates, and
    a retried task sends every row to the same partition. Spark chooses ``num_partitions`` if it is not given.
    """

    def join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        if num_partitions:
            left = left.repartition(num_partitions, *keys)
            right = right.repartition(num_partitions, *keys)
        return left.join(right, list(keys), how)

    if not hot_keys:
        return join(df, lookup, key)
    return join(
        with_salt(df, key, hot_keys),
        replicate_hot_rows(lookup, key, hot_keys),
        key,
        "salt",
    ).drop("salt")


def with_salt(df: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Add a ``salt`` column to the skewed side of a ``salted_join``."""
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *df.columns), F.lit(_get_num_salts(df))
    )
    return df.withColumn("salt", F.when(_is_hot(key, hot_keys), salt).otherwise(0))


def replicate_hot_rows(lookup: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Replicate hot key rows once per ``salt`` value on the lookup side of a ``salted_join``."""
    salts = F.sequence(
        F.lit(0),
        F.when(_is_hot(key, hot_keys), _get_num_salts(lookup) - 1).otherwise(0),
    )
    return lookup.withColumn("salt", F.explode(salts))


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key: broadcast if it is small, salted otherwise."""
    return lookup_joins(df, {key: lookup}, how)


def lookup_joins(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply a ``lookup_join`` for each join key. Hot keys are counted on the input ``df``, so no join runs twice."""
    joined = df
    for key, lookup in lookups.items():
        if can_broadcast(lookup):
            joined = joined.join(F.broadcast(lookup), key, how)
        else:
            hot_keys, row_count = _collect_key_stats(df, key)
            joined = salted_join(
                joined,
                lookup,
                key,
                hot_keys,
                how,
                _estimate_join_tasks(df.sparkSession, row_count),
            )
    return joined


def _collect_key_stats(df: DataFrame, key: str) -> tuple[list, int]:
    """Collect the hot keys and the total row count in a single pass."""
    max_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    key_counts = df.groupBy(key).agg(F.count("*").alias("key_rows"))
    num_salts = _get_num_salts(df)
    total_rows = key_counts.agg(F.sum("key_rows")).scalar()
    threshold = F.greatest(total_rows / num_salts, F.lit(MIN_HOT_KEY_ROWS))
    hot_key_counts = key_counts.filter(
        F.col("key_rows") >= F.least(threshold, F.lit(max_threshold))
    )
    top_keys = hot_key_counts.orderBy(F.desc("key_rows")).limit(
        HOT_KEYS_PER_TASK * num_salts
    )
    # collect_list drops nulls, so wrap each key in a struct.
    ((key_structs, row_count),) = (
        top_keys.agg(F.collect_list(F.struct(key))).select("*", total_rows).collect()
    )
    return [row[key] for row in key_structs], row_count or 0


def _estimate_join_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the number of tasks needed to join ``row_count`` rows, or return None if one per core is enough.

    Spark coalesces partitions by compressed size, which can leave one task sorting millions of narrow rows.
    """
    required_tasks = math.ceil(
        row_count / int(spark.conf.get(JOIN_TASK_ROWS_SETTING, str(JOIN_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required_tasks, shuffle_partitions)
        if required_tasks
        > min(spark.sparkContext.defaultParallelism, shuffle_partitions)
        else None
    )


def _is_hot(key: str, hot_keys: Sequence) -> Column:
    return F.col(key).isNull() | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )


def _get_num_salts(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_SALTS)
