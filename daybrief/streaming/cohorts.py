"""Daily cohort counts that reassign users to an earlier cohort when late events predate their first activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_columns
from daybrief.operators.activity import active_days
from daybrief.operators.cohorts import COHORT_DAYS, with_retention
from daybrief.storage.batches import PartitionedLedger, SnapshotTable
from daybrief.storage.workspace import cached
from daybrief.streaming.live_table import LiveTable

SCHEMA = "cohort_date date, period int, users bigint, retention double"
FIRST_WEEKS_SCHEMA = "user_id bigint, cohort_date date, periods int, bucket int"

# Part of the storage layout: the bucket count must not change for an existing table.
USER_BUCKETS = 32


class CohortCounts(LiveTable):
    """Incrementally maintained user counts and retention per cohort for periods 0 to 7.

    A user's cohort date can only move earlier, so per-user state is just that date and a bitmask of active periods.
    Each batch reads the hash buckets containing its users, persists the state of changed users, and updates the
    counts by subtracting their previous contributions and adding their new ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.counts = SnapshotTable(spark, f"{path}/cohorts", SCHEMA)
        self.first_weeks = PartitionedLedger(
            spark, f"{path}/first_weeks", FIRST_WEEKS_SCHEMA, "bucket", ("user_id",)
        )

    def merge(self, rows: DataFrame, batch: int) -> None:
        if not self.counts.awaits(batch):
            return
        bucket_expr = f"pmod(hash(user_id, 1), {USER_BUCKETS}) AS bucket"
        activity_df = active_days(rows).selectExpr(
            "user_id", "event_date AS cohort_date", "1 AS periods", bucket_expr
        )
        with cached(activity_df) as incoming_df, cached(
            self._changes(incoming_df, batch)
        ) as changes_df:
            changed_buckets = self.first_weeks.add(
                changes_df.select("user_id", "now.*", "bucket"), batch
            )
            self.first_weeks.compact(changed_buckets, batch, _latest_per_user)
            counts_df = (
                self.counts.read()
                .select("cohort_date", "period", "users")
                .union(_cohort_period_deltas(changes_df.select("now.*"), 1))
                .union(_cohort_period_deltas(changes_df.select("before.*"), -1))
                .groupBy("cohort_date", "period")
                .agg(*sum_columns("users"))
            )
            self.counts.write(
                with_retention(counts_df.filter(F.col("users") > 0)), batch
            )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _changes(self, incoming_df: DataFrame, batch: int) -> DataFrame:
        """Return users whose first-week state changes in this batch, with old (``before``) and new (``now``) state."""
        buckets = [
            row.bucket for row in incoming_df.select("bucket").distinct().collect()
        ]
        existing_df = self.first_weeks.read(buckets, before=batch).join(
            incoming_df, "user_id", "semi"
        )
        first_date = F.min("cohort_date").over(Window.partitionBy("user_id"))
        day_offset = "datediff(cohort_date, first_date)"
        bitmask = f"bit_or(if({day_offset} <= {COHORT_DAYS}, shiftleft(periods, {day_offset}), 0)) % {2 << COHORT_DAYS}"
        return (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .withColumn("first_date", first_date)
            .groupBy("user_id", "bucket")
            .agg(
                F.max_by(F.struct("cohort_date", "periods"), "batch").alias("before"),
                F.expr(
                    f"struct(min(cohort_date) AS cohort_date, {bitmask} AS periods) AS now"
                ),
            )
            .filter("NOT before <=> now")
        )


def _cohort_period_deltas(weeks: DataFrame, sign: int) -> DataFrame:
    periods_df = weeks.selectExpr("*", f"explode(sequence(0, {COHORT_DAYS})) AS period")
    return periods_df.filter("bit_get(periods, period) = 1").select(
        "cohort_date", "period", F.lit(sign)
    )


def _latest_per_user(weeks: DataFrame) -> DataFrame:
    latest_exprs = (
        F.max_by(column, "batch").alias(column) for column in ("cohort_date", "periods")
    )
    return weeks.groupBy("bucket", "user_id").agg(*latest_exprs)
