"""Tables written in numbered batches. Writes are idempotent, so a replayed batch is never counted twice.

A table deletes an obsolete directory only if it wrote that directory itself during the current run. Directories left
by earlier runs are listed by ``superseded`` for external cleanup.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybrief.storage import files
from daybrief.storage.partitions import write_partitions
from daybrief.storage.workspace import create_small_dataframe

# A ledger partition is compacted once it has more directories than this. The session config overrides the default.
MAX_PARTS = 16
MAX_PARTS_SETTING = "spark.daybrief.maxLedgerParts"


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def _typed(self, df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema)
        return df.selectExpr(
            *(
                f"CAST({column.name} AS {column.dataType.simpleString()})"
                for column in columns
            )
        )

    def _read(self, paths: list[str], before: int | None = None) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df if before is None else df.filter(F.col("batch") < before)

    def _expire(self, superseded_paths: Iterable[str]) -> None:
        for path in self._written.intersection(superseded_paths):
            files.remove(self.spark, path)
            self._written.remove(path)


class SnapshotTable(_BatchTable):
    """A table stored as one full snapshot per batch in ``batch=N``, committed once Spark writes ``_SUCCESS``."""

    def batches(self) -> list[int]:
        """Return the batch IDs of all snapshot directories, committed or not, in descending order."""
        paths = files.glob_paths(self.spark, self.path, "batch=*")
        return sorted((int(_partition_values(path)[0]) for path in paths), reverse=True)

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, optionally considering only IDs below ``before``."""
        return next(
            filter(
                self._is_complete,
                (n for n in self.batches() if before is None or n < before),
            ),
            None,
        )

    def awaits(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be written. Raise for a skipped batch, which cannot be backfilled."""
        if self._is_complete(batch_id):
            return False
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {last_batch_id} in {self.path}"
            )
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one prior to batch ``before``. Empty if there is none."""
        batch_id = self.last_batch(before)
        return self._read([] if batch_id is None else [self.folder(batch_id)]).drop(
            "batch"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for ``batch_id``, overwriting any incomplete attempt."""
        self._store(df, batch_id, complete=True)
        if len(self._written) > 1:
            self._expire(self.superseded())
        self._written.add(self.folder(batch_id))

    def upsert(self, updates_df: DataFrame, key: str, batch_id: int) -> None:
        """Upsert ``updates_df`` by ``key`` and write the result as a new snapshot."""
        df = (
            self.read()
            .withColumn("is_new", F.lit(False))
            .unionByName(updates_df.withColumn("is_new", F.lit(True)))
        )
        latest_df = df.groupBy(key).agg(
            F.max_by(F.struct(*updates_df.columns), "is_new").alias("newest")
        )
        self.write(latest_df.select("newest.*"), batch_id)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the current snapshot with ``transform``, which must be idempotent, and invalidate all others.

        The result goes to a staging table first, so the next call can complete an interrupted rewrite.
        """
        staging = SnapshotTable(self.spark, f"{self.path}_rewritten", self.schema)
        if (source_id := self.last_batch()) is not None:
            staging._store(transform(self.read()), source_id, complete=True)
        if (staged_id := staging.last_batch()) is not None:
            self._void(batch_id for batch_id in self.batches() if batch_id != staged_id)
            # Rows staged by an interrupted call still need this call's transform.
            self._store(
                staging.read() if staged_id == source_id else transform(staging.read()),
                staged_id,
                complete=True,
            )
            staging._void(staging.batches())

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's snapshot directory."""
        return f"{self.path}/batch={batch_id}"

    def superseded(self) -> list[str]:
        """List directories older than the last two committed snapshots. The previous one is kept for active readers."""
        previous_id = self.last_batch(self.last_batch())
        return [
            self.folder(n)
            for n in self.batches()
            if previous_id is not None and n < previous_id
        ]

    def _store(self, df: DataFrame, batch_id: int, complete: bool) -> None:
        writer = self._typed(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", complete
        )
        writer.mode("overwrite").parquet(self.folder(batch_id))

    def _void(self, batch_ids: Iterable[int]) -> None:
        for batch_id in batch_ids:
            self._store(self._read([]), batch_id, complete=False)

    def _is_complete(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")


class Ledger(_BatchTable):
    """An append-only table with one ``batch=N`` directory per batch."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same ID."""
        self._typed(df).hint("rebalance").write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows with their ``batch`` column, optionally limited to batch IDs below ``before``."""
        return self._read(
            [self.path] if files.exists(self.spark, self.path) else [], before
        )


class _Part(NamedTuple):
    batch: int
    compacted: bool
    folder: str


@dataclass(frozen=True)
class PartitionedLedger(_BatchTable):
    """A ledger partitioned as ``<key>=V/batch=N``, so a batch lists and reads only the partitions it affects.

    A compacted directory covers all batches in its partition up to its own batch ID. Files are sorted by ``order``.
    """

    key: str = "event_date"
    order: tuple[str, ...] = ()

    def add(self, df: DataFrame, batch_id: int) -> set[str]:
        """Write a batch, overwriting any previous attempt with the same ID, and return the partitions written."""
        return self._write(df, batch_id, compacted=False)

    def compact(
        self,
        partitions: Iterable[object],
        before: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the given partitions that have too many directories, merging all earlier batches with ``combine``.

        Only completed batches are compacted, so the current batch reads the same rows if it is retried.
        """
        limit = int(self.spark.conf.get(MAX_PARTS_SETTING, str(MAX_PARTS)))
        if before > limit:
            to_compact = [
                name
                for name, parts in self._parts(partitions, before).items()
                if len(_active_parts(parts)) > limit
            ]
            if to_compact:
                self._write(
                    combine(self.read(to_compact, before)), before - 1, compacted=True
                )
                self._expire(self.superseded(to_compact))

    def divisions(self, batch_id: int | None = None) -> set[str]:
        """Return the values of the partitions that have rows, optionally only those written by ``batch_id``."""
        pattern = (
            f"{self.key}=*" if batch_id is None else f"{self.key}=*/batch={batch_id}"
        )
        return {
            _partition_values(path)[0]
            for path in files.glob_paths(self.spark, self.path, pattern)
        }

    def read(
        self, partitions: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the rows with their ``batch`` column, optionally limited to ``partitions`` and IDs below ``before``."""
        paths = [
            part.folder
            for parts in self._parts(partitions, before).values()
            for part in _active_parts(parts)
        ]
        return self._read(sorted(paths)).drop("compacted")

    def superseded(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List directories replaced before the latest compaction, whose own inputs are kept for active readers."""
        replaced = (
            parts[: -len(_active_parts(parts))]
            for parts in self._parts(partitions, None).values()
        )
        return [
            part.folder
            for parts in replaced
            if parts
            for part in parts[: -len(_active_parts(parts))]
        ]

    def _write(self, df: DataFrame, batch_id: int, compacted: bool) -> set[str]:
        output_df = self._typed(df).withColumns(
            {"batch": F.lit(batch_id), "compacted": F.lit(int(compacted))}
        )
        write_partitions(
            output_df, self.path, self.key, "batch", "compacted", order=self.order
        )
        paths = files.glob_paths(
            self.spark,
            self.path,
            f"{self.key}=*/batch={batch_id}/compacted={compacted:d}",
        )
        self._written.update(f"{self.path}/{path}" for path in paths)
        return {_partition_values(path)[0] for path in paths}

    def _parts(
        self, partitions: Iterable[object] | None, before: int | None
    ) -> dict[str, list[_Part]]:
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        parts_by_partition = defaultdict(list)
        for path in files.glob_paths(
            self.spark, self.path, f"{self.key}={partition_glob}/batch=*/compacted=*"
        ):
            partition, batch_id, compacted = _partition_values(path)
            if before is None or int(batch_id) < before:
                parts_by_partition[partition].append(
                    _Part(int(batch_id), compacted == "1", f"{self.path}/{path}")
                )
        return {
            partition: sorted(parts) for partition, parts in parts_by_partition.items()
        }


def _active_parts(parts: list[_Part]) -> list[_Part]:
    return parts[
        max((index for index, part in enumerate(parts) if part.compacted), default=0) :
    ]


def _partition_values(path: str) -> list[str]:
    return [segment.partition("=")[2] for segment in path.split("/")]
