"""CTR analysis for the feed experiment: significance tests against the control and bootstrap confidence intervals."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.counts import sum_columns
from daybrief.operators.kpis import count_user_actions
from daybrief.storage.workspace import materialize

CONTROL_GROUP = 0

# CTRs are ranked within this many bands to avoid a global sort in a single task.
RANK_BANDS = 256

# The bootstrap resamples this many random buckets of users per group. The number of replicates must be prime.
BOOTSTRAP_BUCKETS = 1024
BOOTSTRAP_REPLICATES = 2003


def get_participants(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``likes``, ``views`` and ``exp_group`` for each enrolled user with at least one view."""
    viewers = count_user_actions(feed).filter(F.col("views") > 0)
    return viewers.join(
        users.filter(F.col("exp_group").isNotNull()).select("user_id", "exp_group"),
        "user_id",
    )


def compare_with_control(participants: DataFrame) -> DataFrame:
    """Compute Welch's t and Mann-Whitney U on per-user CTR for each group of ``participants`` against the control."""
    ctr = F.col("ctr")
    user_ctrs = materialize(
        participants.select("exp_group", (F.col("likes") / F.col("views")).alias("ctr"))
    )
    # Force zero variance when all values are equal, since merging partial aggregates can introduce rounding error.
    variance = F.var_samp(ctr) * (F.min(ctr) < F.max(ctr)).cast("int")
    moments = (
        F.count("*").alias("users"),
        F.avg(ctr).alias("mean"),
        (variance / F.count("*")).alias("mean_variance"),
    )
    control = (
        user_ctrs.filter(F.col("exp_group") == CONTROL_GROUP).agg(*moments).first()
    )

    control_mean = F.lit(control.mean).cast("double")
    std_error = F.sqrt(
        F.col("mean_variance") + F.lit(control.mean_variance).cast("double")
    )
    group_stats = (
        user_ctrs.groupBy("exp_group")
        .agg(*moments)
        .join(_compute_u_statistics(user_ctrs), "exp_group")
    )
    return group_stats.select(
        "exp_group",
        "users",
        F.lit(control.users).cast("bigint").alias("control_users"),
        F.col("mean").alias("mean_ctr"),
        control_mean.alias("control_mean_ctr"),
        std_error.alias("std_error"),
        F.try_divide(F.col("mean") - control_mean, std_error).alias("t_statistic"),
        "u_statistic",
    )


def _compute_u_statistics(user_ctrs: DataFrame) -> DataFrame:
    """Compute each group's U without a cross join, from cumulative control counts across and within CTR bands."""
    ctr = F.col("ctr")
    is_control = F.col("exp_group") == CONTROL_GROUP
    banded = user_ctrs.withColumn(
        "band", F.floor(RANK_BANDS - RANK_BANDS / (ctr + 1)).cast("int")
    )
    band_sizes = dict(banded.filter(is_control).groupBy("band").count().collect())
    band_offsets = _long_array_literal(
        accumulate((band_sizes.get(band, 0) for band in range(RANK_BANDS)), initial=0)
    )

    control_count = F.sum(F.when(is_control, F.col("users")).otherwise(0))
    band_window = Window.partitionBy("band").orderBy(ctr)
    tie_count = control_count.over(
        band_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        banded.groupBy("exp_group", "band", "ctr")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "wins",
            band_offsets[F.col("band")]
            + control_count.over(band_window)
            - tie_count / 2,
        )
        .filter(~is_control)
        .groupBy("exp_group")
        .agg(F.sum(F.col("wins") * F.col("users")).alias("u_statistic"))
    )


def compute_bootstrap_intervals(participants: DataFrame) -> DataFrame:
    """Compute each group's overall CTR and 95% confidence interval with a Poisson bootstrap over ``participants``.

    Users are hashed into a fixed number of buckets, which preserves independence and keeps the resampling cost
    constant as the data grows. All draws are derived from hashes, so the result is deterministic.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(BOOTSTRAP_BUCKETS)).alias("bucket")
    buckets = participants.groupBy("exp_group", bucket).agg(
        F.count("*").alias("users"), *sum_columns("likes", "views")
    )
    weight = _poisson_weight(F.col("bucket"), F.col("replicate"))
    resampled_ctr = F.try_divide(
        F.sum(weight * F.col("likes")), F.sum(weight * F.col("views"))
    )
    replicates = (
        buckets.repartition(
            participants.sparkSession.sparkContext.defaultParallelism,
            "exp_group",
            "bucket",
        )
        .withColumn(
            "replicate", F.explode(F.sequence(F.lit(1), F.lit(BOOTSTRAP_REPLICATES)))
        )
        .groupBy("exp_group", "replicate")
        .agg(
            *sum_columns("users"),
            (F.sum("likes") / F.sum("views")).alias("ctr"),
            resampled_ctr.alias("resampled"),
        )
    )
    return replicates.groupBy("exp_group", "users", "ctr").agg(
        F.percentile("resampled", 0.025).alias("ctr_low"),
        F.percentile("resampled", 0.975).alias("ctr_high"),
    )


def _poisson_weight(bucket: Column, replicate: Column) -> Column:
    """Return the number of times a bucket is sampled in a replicate.

    Each bucket uses its own pseudorandom permutation of the same evenly spaced Poisson(1) quantiles. Every weight
    thus occurs with its expected frequency, which keeps the interval stable when one account dominates a group.
    """
    num_replicates = BOOTSTRAP_REPLICATES
    cdf = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
    quantiles = _long_array_literal(
        bisect(cdf, (index + 0.5) / num_replicates) for index in range(num_replicates)
    )
    stride = F.pmod(F.xxhash64(bucket, F.lit("stride")), F.lit(num_replicates - 1)) + 1
    offset = F.pmod(F.xxhash64(bucket, F.lit("offset")), F.lit(num_replicates))
    return quantiles[((stride * replicate + offset) % num_replicates).cast("int")]


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
