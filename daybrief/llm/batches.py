"""Helpers for running NumPy code over a text column in small Arrow slices, keeping task memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

# Slightly less than four slices, so the last row of a batch rarely ends up in a slice of its own.
BATCH_BYTES = 4_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few slices, unless a batch size is already configured.

    Each batch has three off-heap copies: the column vectors, the serialized message and the Python worker's copy.
    Spark reads the setting at execution time, so it must remain set.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text``, which must be non-null, with the columns returned by ``func`` and declared in ``result_ddl``."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    passthrough_cols = passthrough_schema.names
    output_cols = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *func(batch["text"])],
                names=output_cols,
            )
            # Arrow's pool retains freed memory and workers are reused, so later stages would inherit this peak usage.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
