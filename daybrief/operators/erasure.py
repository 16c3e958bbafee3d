"""Erase deleted accounts from event logs and compute audit counts for the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_if
from daybrief.operators.skew import lookup_joins

_ID_COLUMNS = ("user_id", "receiver_id")


def named_accounts(log: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account that a log references as a user or receiver.

    For a log without receivers, erasure depends only on the user. In that case, also count each user's ``rows`` per
    event date and load date, so pending changes can be computed without a second scan of the log.
    """
    if "receiver_id" in log.columns:
        return log.select(F.explode(F.array(*_ID_COLUMNS)).alias("user_id")).distinct()
    return log.groupBy("user_id", "event_date", _load_date()).agg(
        F.count("*").alias("rows")
    )


def find_deleted_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows from ``named_accounts`` with a non-null ``user_id`` that is missing from ``users``."""
    # Avoid an anti join: Spark would push it below the aggregation, shuffling and sorting every log row.
    joined = accounts.join(
        users.select("user_id", F.lit(True).alias("has_account")), "user_id", "left"
    )
    return joined.filter("user_id IS NOT NULL AND has_account IS NULL").drop(
        "has_account"
    )


def flag_rows_for_erasure(log: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Flag rows as ``removed`` if the user is deleted, or ``cleared`` if only the receiver is deleted."""
    id_cols = [name for name in _ID_COLUMNS if name in log.columns]
    lookups = {
        name: deleted_accounts.selectExpr(
            f"user_id AS {name}", f"true AS deleted_{name}"
        )
        for name in id_cols
    }
    removed = F.col("deleted_user_id").isNotNull()
    cleared = (
        ~removed & F.col("deleted_receiver_id").isNotNull()
        if "receiver_id" in id_cols
        else F.lit(False)
    )
    return lookup_joins(log, lookups, "left").select(
        *log.columns, removed.alias("removed"), cleared.alias("cleared")
    )


def apply_erasure(log: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Drop the rows of deleted users and set deleted receivers to null."""
    retained = flag_rows_for_erasure(log, deleted_accounts).filter("NOT removed")
    if "receiver_id" in log.columns:
        retained = retained.withColumn(
            "receiver_id", F.when(~F.col("cleared"), F.col("receiver_id"))
        )
    return retained.select(*log.columns)


def count_pending_changes(log: DataFrame, deleted_accounts: DataFrame) -> DataFrame:
    """Count the rows that erasure will remove or clear, per affected event date and load date."""
    affected = (
        flag_rows_for_erasure(log, deleted_accounts)
        .filter("removed OR cleared")
        .groupBy("event_date", _load_date())
    )
    return affected.agg(
        F.count_if("removed").alias("rows_removed"),
        F.count_if("cleared").alias("receivers_cleared"),
    )


def count_pending_removals(deleted_accounts: DataFrame) -> DataFrame:
    """Sum the ``rows`` from ``find_deleted_accounts``; matches ``count_pending_changes`` for a log without receivers."""
    removal_counts = deleted_accounts.groupBy("event_date", "load_date").agg(
        F.sum("rows").alias("rows_removed")
    )
    return removal_counts.withColumn("receivers_cleared", F.lit(0))


def summarize_remaining_events(events: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct receivers per section and load date."""
    participants = events.select(
        "section", _load_date(), F.posexplode(F.array(*_ID_COLUMNS)).alias("role", "id")
    )
    is_actor = F.col("role") == 0
    has_id = F.col("id").isNotNull()
    return (
        participants.groupBy(*participants.columns)
        .count()
        .groupBy("section", "load_date")
        .agg(
            sum_if(is_actor, "count").alias("rows_kept"),
            F.count_if(has_id & is_actor).alias("users_kept"),
            F.count_if(has_id & ~is_actor).alias("receivers_kept"),
        )
    )


def _load_date() -> Column:
    return F.col("loaded_at").cast("date").alias("load_date")
