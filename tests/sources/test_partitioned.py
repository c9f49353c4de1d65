"""Tests for tables with atomic partition-level commits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantlake.sources import partitioned
from plantlake.sources.keyed import KeyedTable
from plantlake.sources.partitioned import PartitionedTable, list_unreferenced_folders
from tests.comparing import assert_same_rows
from tests.deliveries import get_file_mtimes, make_df

SCHEMA_DDL = "day bigint, units bigint"
ROWS = [(1, 10), (2, 20), (None, 30)]


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("units").alias("units"))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path), SCHEMA_DDL, "day")


@pytest.fixture
def table(spark, reopen) -> PartitionedTable:
    seeded_table = reopen()
    seeded_table.commit(make_df(spark, SCHEMA_DDL, ROWS), note="first")
    return seeded_table


def test_new_table_is_empty(reopen):
    assert reopen().read().dtypes == [("day", "bigint"), ("units", "bigint")]
    assert reopen().read().count() == 0


def test_read_lists_only_requested_partitions(table):
    assert_same_rows(table.read({"2", None}), [(2, 20), (None, 30)])
    assert not any("day=1" in file for file in table.read({"2", None}).inputFiles())


def test_rewrite_preserves_unaffected_partitions(spark, table, reopen):
    unaffected_files = table.read({"1"}).inputFiles()
    updates_df = make_df(spark, SCHEMA_DDL, [(2, 1), (None, 2), (4, 3)])
    table.rewrite(
        table.partitions_hit_by(updates_df), updates_df, add_up, note="second"
    )
    assert_same_rows(reopen().read(), [(1, 10), (2, 21), (None, 32), (4, 3)])
    assert reopen().read({"1"}).inputFiles() == unaffected_files
    assert reopen().note == "second"


def test_failed_commit_leaves_table_unchanged(spark, table, reopen):
    failing_df = spark.range(8).filter("assert_true(id < 7, 'disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        table.commit(
            failing_df.selectExpr("id AS day", "id AS units"),
            table.folders({"1"}),
            "second",
        )
    assert_same_rows(reopen().read(), ROWS)
    assert reopen().note == "first"


def test_append_compacts_only_small_folders(spark, table, monkeypatch):
    monkeypatch.setattr(partitioned, "COMPACT_AT", 4)
    large_batch = [(1, units) for units in range(100, 5000)]
    table.append(make_df(spark, SCHEMA_DDL, large_batch))
    large_files = set(table.read_last_written().inputFiles())
    for units in (11, 12, 13):
        table.append(make_df(spark, SCHEMA_DDL, [(1, units)]))
    assert len(table.folders({"1"})) == 2 and large_files < set(
        table.read().inputFiles()
    )
    assert_same_rows(table.read(), [*ROWS, *large_batch, (1, 11), (1, 12), (1, 13)])


def test_cleanup_deletes_only_files_written_in_same_run(table, reopen, tmp_path):
    table.commit(replacing=table.folders({"1"}))
    table.free_retired()
    assert len(get_file_mtimes(tmp_path)) == 2

    reopened_table = reopen()
    reopened_table.commit(replacing=reopened_table.folders({"2"}))
    reopened_table.free_retired()
    assert len(get_file_mtimes(tmp_path)) == 2
    assert [
        path.rsplit("/", 1)[1] for path in list_unreferenced_folders(table.root)
    ] == ["day=2"]
    assert_same_rows(reopened_table.read(), [(None, 30)])


def test_concurrent_commit_is_rejected(table, reopen):
    concurrent_writer = reopen()
    table.commit(note="second")
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(note="also second")


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA_DDL, "day", add_up, buckets=4, ids_per_block=10
    )
    keyed_table.upsert(make_df(spark, SCHEMA_DDL, [(1, 1), (11, 1), (-25, 1)]))
    existing_files = set(keyed_table.read().inputFiles())
    keyed_table.upsert(make_df(spark, SCHEMA_DDL, [(11, 5), (12, 5), (-25, 5)]))
    assert_same_rows(keyed_table.read(), [(1, 1), (11, 6), (12, 5), (-25, 6)])
    assert existing_files < set(keyed_table.read().inputFiles())
