"""Tests that batch writes are idempotent and atomic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadwatch.sources.batches import AppendTable, Backlog, KeyedTable
from tests.support import assert_rows, frame, temporary_conf

SCHEMA = "key INT, value STRING"


def test_duplicate_batch_is_skipped(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    table.write(frame(spark, [(1, "first")], SCHEMA), 0)
    table.write(frame(spark, [(1, "again")], SCHEMA), 0)
    table.write(frame(spark, [(2, "next")], SCHEMA))
    assert table.batches() == [0, 1]
    assert_rows(table.read(), [(1, "first"), (2, "next")])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "part-0.csv").write_text("1,half\n")
    table = AppendTable(spark, str(tmp_path), SCHEMA, "csv")
    assert_rows(table.read(), [])
    table.write(frame(spark, [(1, "whole")], SCHEMA))
    assert_rows(table.read(), [(1, "whole")])


def test_retire_removes_only_batches_from_current_run(spark, tmp_path):
    df = frame(spark, [(1, "a")], SCHEMA)
    AppendTable(spark, str(tmp_path), SCHEMA).write(df, 0)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.write(df, 1)
    table.retire(before=2)
    assert table.batches() == [0]


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_upserts_and_deletes(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
    table.create(frame(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")], SCHEMA))
    table.write(frame(spark, [(1, None), (5, "e")], SCHEMA))
    table.write(
        frame(spark, [(2, "", True), (3, "", True)], f"{SCHEMA}, is_deleted BOOLEAN")
    )
    table.write(frame(spark, [(3, "back")], SCHEMA))
    assert_rows(table.read(), [(1, None), (3, "back"), (4, "d"), (5, "e")])
    assert_rows(
        table.read(matching=frame(spark, [(2,), (4,), (4,)], "key INT")), [(4, "d")]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.create(frame(spark, [(1, "a")], SCHEMA))
    value = F.when(F.col("id") < 7, "new").otherwise(F.raise_error("lost executor"))
    changes_df = spark.range(8).select(
        F.col("id").cast("int").alias("key"), value.alias("value")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        table.write(changes_df)
    assert_rows(table.read(), [(1, "a")])


def test_compaction_rewrites_only_changed_partitions_and_deletes_old_batches(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2, partition_by="key"
    )
    table.create(frame(spark, [(1, "idle"), (2, "busy")], SCHEMA))
    for version in range(9):
        table.write(frame(spark, [(2, str(version))], SCHEMA))
    assert_rows(table.read(), [(1, "idle"), (2, "8")])
    assert_rows(table.read(partitions=[1, 3]), [(1, "idle")])
    folders = ("snapshots/partition=1", "snapshots/partition=2", "changes")
    assert [len(list((tmp_path / folder).glob("batch=*"))) for folder in folders] == [
        1,
        2,
        3,
    ]


def test_backlog_retains_pending_rows_and_deletes_old_batches(spark, tmp_path):
    backlog = Backlog(spark, str(tmp_path), SCHEMA, fold_every=2)
    for batch_id in (0, 1, 1, 2, 3):
        rows = [(batch_id, "soon"), (batch_id + 10, "later")]
        assert_rows(backlog.add(frame(spark, rows, SCHEMA), batch_id), rows)
        backlog.trim(F.col("key") > batch_id, batch_id)
    reopened = Backlog(spark, str(tmp_path), SCHEMA)
    assert_rows(reopened.read(), [(key, "later") for key in range(10, 14)])
    assert {folder.name for folder in tmp_path.glob("*/batch=*")} == {"batch=3"}


def test_large_changelog_is_read_with_bounded_task_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in ("old", "new"):
        table.write(frame(spark, [(key, value) for key in range(2000)], SCHEMA))
    with temporary_conf(spark, "spark.roadwatch.taskRows", "200"):
        df = table.read()
    assert_rows(df, [(key, "new") for key in range(2000)])
    task_sizes_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert task_sizes_df.agg(F.max("count")).first()[0] < 200
