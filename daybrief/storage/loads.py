"""Tracks the load-time ranges a table has ingested, so scheduled runs neither skip nor duplicate rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.storage.batches import SnapshotTable
from daybrief.storage.workspace import create_small_dataframe

_SCHEMA = "number bigint, loaded_from timestamp_ntz, loaded_before timestamp_ntz"
_TICK = timedelta(microseconds=1)


class LoadError(ValueError):
    """Raised when a batch conflicts with a table's load history, or a required batch is missing."""


class Load(NamedTuple):
    """A numbered batch covering the load-time range ``[loaded_from, loaded_before)``."""

    number: int
    loaded_from: datetime
    loaded_before: datetime

    def __str__(self) -> str:
        return f"batch {self.number} (loaded from {self.loaded_from} before {self.loaded_before})"


@dataclass(frozen=True)
class LoadHistory:
    """The load-time range of each batch of ``table``, stored alongside it. A range is committed once its batch is."""

    table: SnapshotTable

    def reach(self) -> datetime | None:
        """Return the exclusive high-water mark of ingested load times, or None if no load is committed."""
        committed, _ = self._recorded()
        return committed[-1].loaded_before if committed else None

    def begin(
        self,
        df: DataFrame,
        batch_id: int | None,
        start: datetime | None,
        end: datetime | None,
    ) -> Load | None:
        """Record and return the next load to merge, or return None if it has already been ingested.

        ``batch_id`` defaults to the next ID. If ``start`` is also omitted, the load starts where the last one ended.
        With an explicit ``batch_id``, ``start`` defaults to the earliest load time in ``df``. ``end`` defaults to just
        after the latest. Raises ``LoadError`` on a gap, an overlap, or a known ID with a different range.
        """
        committed, pending = self._recorded()
        last_load = committed[-1] if committed else Load(0, datetime.min, datetime.min)
        if not committed and self.table.last_batch() is not None:
            raise LoadError(f"{self.table.path} was not filled by spans of load times")
        earliest = None
        if end is None or start is None and batch_id is not None and committed:
            earliest, latest = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
            end = end or max(
                latest + _TICK if latest else datetime.min, start or datetime.min
            )
            if (
                batch_id is None
                and start is None
                and committed
                and end <= last_load.loaded_before
            ):
                return None
        for load in committed:
            if (
                batch_id in (None, load.number)
                and start in (None, load.loaded_from)
                and end == load.loaded_before
            ):
                return None
        if start is None:
            start = (
                min(earliest, last_load.loaded_before)
                if earliest and batch_id is not None
                else last_load.loaded_before
            )
        load = Load(last_load.number + 1 if batch_id is None else batch_id, start, end)
        if (
            end < start
            or committed
            and (load.number <= last_load.number or start != last_load.loaded_before)
        ):
            raise LoadError(f"{load} does not follow {last_load} in {self.table.path}")
        if pending and (load[:2] != pending[:2] or end < pending.loaded_before):
            raise LoadError(
                f"{load} does not cover the unfinished {pending} in {self.table.path}"
            )
        ranges = [
            (entry.number, *(time.isoformat() for time in entry[1:]))
            for entry in (*committed, load)
        ]
        self._record.write(
            create_small_dataframe(self.table.spark, ranges, _SCHEMA), load.number
        )
        return load

    @property
    def _record(self) -> SnapshotTable:
        return SnapshotTable(self.table.spark, f"{self.table.path}_loads", _SCHEMA)

    def _recorded(self) -> tuple[list[Load], Load | None]:
        """Return the committed loads and the pending load, if one was started but not committed."""
        if self._record.last_batch() is None:
            return [], None
        loads = sorted(Load(*row) for row in self._record.read().collect())
        last_batch_id = self.table.last_batch()
        return (
            (loads, None)
            if loads[-1].number == last_batch_id
            else (loads[:-1], loads[-1])
        )
