"""Tests for partition publishing and batch tables with retries, failed writes and empty results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybrief.storage import workspace
from daybrief.storage.batches import MAX_PARTS_SETTING, PartitionedLedger, SnapshotTable
from daybrief.storage.partitions import publish_dates
from tests.support import list_data_files, collect_sorted_rows, session_with

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


def edition(spark, report_date, version, rows=3):
    return spark.range(rows).select(
        F.lit(report_date).alias("report_date"), "id", F.lit(version).alias("edition")
    )


def count_rows_by_edition(spark, path):
    return collect_sorted_rows(
        spark.read.parquet(path).groupBy("report_date", "edition").count()
    )


@pytest.fixture
def table(spark, tmp_path):
    publish_dates(
        edition(spark, FIRST, 1).union(edition(spark, SECOND, 1)),
        str(tmp_path),
        [FIRST, SECOND],
    )
    return str(tmp_path)


def test_publish_overwrites_only_target_partitions(spark, table):
    untouched_files = list_data_files(f"{table}/report_date={FIRST}")
    publish_dates(
        edition(spark, SECOND, 2, rows=5).union(edition(spark, FIRST, 2)),
        table,
        [SECOND],
    )
    assert count_rows_by_edition(spark, table) == [(FIRST, 1, 3), (SECOND, 2, 5)]
    assert untouched_files <= list_data_files(table)


def test_empty_result_clears_target_partition(spark, table):
    assert publish_dates(edition(spark, SECOND, 2, rows=0), table, [SECOND]).isEmpty()
    assert count_rows_by_edition(spark, table) == [(FIRST, 1, 3)]


def test_failed_publish_preserves_previous_version(spark, table):
    failing_df = edition(
        spark, SECOND, F.when(F.col("id") < 2, 2).otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        publish_dates(failing_df, table, [SECOND])
    assert count_rows_by_edition(spark, table) == [(FIRST, 1, 3), (SECOND, 1, 3)]


def test_uncommitted_snapshot_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(1), 9)
    table.write(spark.range(2), 10)
    Path(tmp_path, "batch=10", "_SUCCESS").unlink()

    assert (table.awaits(9), table.awaits(10), table.read().count()) == (False, True, 1)
    table.write(spark.range(3), 10)
    assert (table.read().count(), table.read(before=10).count()) == (3, 1)


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 2)
    with pytest.raises(ValueError, match="batch 1 cannot follow batch 2"):
        table.awaits(1)


def test_ledger_writes_are_idempotent_per_batch(spark, tmp_path):
    ledger = PartitionedLedger(
        spark, str(tmp_path / "ledger"), "id bigint, event_date date"
    )
    for batch_id, event_date in ((1, FIRST), (2, SECOND), (2, SECOND), (3, SECOND)):
        ledger.add(spark.range(1).withColumn("event_date", F.lit(event_date)), batch_id)
    assert collect_sorted_rows(ledger.read(), "event_date", "batch") == [
        (FIRST, 1),
        (SECOND, 2),
        (SECOND, 3),
    ]
    assert collect_sorted_rows(
        ledger.read([SECOND, date(2020, 1, 1)], before=3), "batch"
    ) == [(2,)]
    assert ledger.divisions(3) == {str(SECOND)}


def test_table_expires_own_snapshots_and_lists_superseded_ones_from_earlier_runs(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path), "id bigint").write(spark.range(1), 1)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(2, 6):
        table.write(spark.range(batch_id), batch_id)
    assert table.batches() == [5, 4, 1]
    assert table.superseded() == [f"{tmp_path}/batch=1"]


def test_ledger_compaction_bounds_file_count_and_preserves_sums(spark, tmp_path):
    session = session_with(spark, {MAX_PARTS_SETTING: 2})
    ledger = PartitionedLedger(session, str(tmp_path), "id bigint, event_date date")
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        affected_partitions = ledger.add(
            session.range(batch_id, batch_id + 1).withColumn(
                "event_date", F.lit(FIRST)
            ),
            batch_id,
        )
        ledger.compact(
            affected_partitions,
            batch_id,
            lambda rows: rows.groupBy("event_date").agg(F.sum("id").alias("id")),
        )
        assert sum(row.id for row in ledger.read(before=batch_id).collect()) == sum(
            range(batch_id)
        )
        assert len(ledger.read().inputFiles()) <= 3
    assert len(list_data_files(tmp_path)) <= 6 and ledger.superseded() == []


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(5))
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 5
    assert materialized_df.inputFiles() and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(unconfigured_spark)
