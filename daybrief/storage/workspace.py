"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from daybrief.storage import files

_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary one, which is removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = files.make_temporary_folder(
            spark, f"file:{tempfile.gettempdir()}"
        )
    return _local_folders[sc.applicationId]


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a job's directory under ``output``, which defaults to a new path in the shared checkpoint directory.

    Jobs write only to their own directory, so they can share one ``output`` without modifying anything else in it.
    """
    root = output or f"{shared_folder(spark)}/output-{uuid4().hex}"
    return f"{root}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table that lasts until the application exits, and read it back.

    This truncates the lineage like a checkpoint, and also gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = files.make_temporary_folder(spark, shared_folder(spark))
    frame.write.mode("append").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of numbers and strings, such as model weights, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    seed_df = spark.range(1, numPartitions=1).filter(F.lit(bool(rows)))
    return seed_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
