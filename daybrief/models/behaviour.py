"""Behavioural segmentation using k-means on each user's log-transformed views, likes, messages and active days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.storage.partitions import replace_table
from daybrief.storage.workspace import materialize, create_small_dataframe

COUNT_COLUMNS = ("views", "likes", "messages", "active_days")
NUM_SEGMENTS = 5
CENTROIDS_SCHEMA = "segment int, users bigint, centre array<double>"


def train(counts_df: DataFrame, path: str, num_segments: int = NUM_SEGMENTS) -> None:
    """Fit k-means and write the centroids, in ``ln(1 + count)`` space, numbered from 1 by descending segment size.

    Users with identical counts are aggregated into one weighted point to reduce the data that k-means iterates over.
    """
    points = materialize(
        counts_df.groupBy(*COUNT_COLUMNS).agg(F.count("*").alias("users"))
    )
    rows = []
    if not points.isEmpty():
        features_df = points.withColumn(
            "features", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
        )
        model = KMeans(
            k=num_segments, weightCol="users", seed=1, maxIter=100, tol=1e-3
        ).fit(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        clusters = (
            points.groupBy(_nearest_centroid(centroids).alias("number"))
            .agg(F.sum("users").alias("users"))
            .collect()
        )
        by_size = sorted(clusters, key=lambda row: (-row.users, row.number))
        rows = [
            (segment, row.users, centroids[row.number - 1])
            for segment, row in enumerate(by_size, start=1)
        ]
    replace_table(
        create_small_dataframe(counts_df.sparkSession, rows, CENTROIDS_SCHEMA), path
    )


def with_segment(counts_df: DataFrame, path: str) -> DataFrame:
    """Add a ``segment`` column that assigns each row to the nearest stored centroid."""
    centroid_rows = sorted(
        counts_df.sparkSession.read.schema(CENTROIDS_SCHEMA).parquet(path).collect()
    )
    return counts_df.withColumn(
        "segment", _nearest_centroid([row.centre for row in centroid_rows])
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the nearest centroid."""
    squared = (
        sum(
            (F.log1p(name) - coord) ** 2
            for name, coord in zip(COUNT_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    distances = F.array(*squared).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")
