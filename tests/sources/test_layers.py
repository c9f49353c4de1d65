"""Tests that committed table versions are immutable and uncommitted versions are never read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantlake.sources.layers import Lake, Layer, NoVersionError, VersionExistsError
from tests.comparing import assert_same_rows
from tests.deliveries import get_file_mtimes, make_df

FIRST = "20260101T100000"
SECOND = "20260102T120000"
THIRD = "20260103T150000"


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


def test_versions_are_ordered_by_name_regardless_of_write_order(spark, layer):
    for row_count, version in [(1, FIRST), (3, THIRD), (2, SECOND)]:
        layer.write("t", spark.range(row_count), version)
    assert layer.versions("t") == [FIRST, SECOND, THIRD]
    assert layer.read("t").count() == 3
    assert all(THIRD in file for file in layer.read("t").inputFiles())
    counts_df = layer.read_history("t").groupBy("version").count()
    assert_same_rows(counts_df, [(FIRST, 1), (SECOND, 2), (THIRD, 3)])


def test_committed_version_cannot_be_overwritten(spark, layer):
    layer.write("t", spark.range(1), FIRST)
    mtimes_before = get_file_mtimes(layer.folder("t", FIRST).path)
    with pytest.raises(VersionExistsError):
        layer.write("t", spark.range(5), FIRST)
    with pytest.raises(VersionExistsError):
        layer.write_versions(
            "t", spark.range(5).withColumn("version", F.lit(FIRST)), [FIRST]
        )
    assert get_file_mtimes(layer.folder("t", FIRST).path) == mtimes_before


def test_versions_increase_monotonically_despite_clock_skew(spark, layer):
    layer.write("t", spark.range(1), "29991231T235959")
    layer.write("t", spark.range(2))
    assert layer.newest("t") == "30000101T000000"


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, layer):
    layer.write("t", spark.range(1), FIRST)
    spark.range(9).write.parquet(layer.folder("t", SECOND).path)
    assert layer.versions("t") == [FIRST]
    assert layer.read("t").count() == 1
    with pytest.raises(NoVersionError):
        layer.read("t", SECOND)
    assert layer.write("t", spark.range(2), SECOND).count() == 2


def test_failed_write_publishes_no_version(spark, layer):
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        layer.write("t", failing_df)
    assert layer.newest("t") is None
    assert layer.read_all(["t"]) == {}


def test_empty_table_preserves_schema_and_column_order(spark, layer):
    empty_df = make_df(spark, "day date, units bigint", [])
    layer.write("t", empty_df, partition_by="day")
    assert layer.read("t").dtypes == empty_df.dtypes


def test_table_names_cannot_escape_layer_root(spark, layer, tmp_path):
    names = ["", "../up", ".", "_hidden", "a b/c", "50%", "x=1", "{a,b}*"]
    for name in names:
        layer.write(name, spark.range(1, numPartitions=1), FIRST)
    assert sorted(layer.tables()) == sorted(names)
    assert [entry.name for entry in tmp_path.iterdir()] == ["layer"]


def test_version_name_must_be_a_timestamp(spark, layer):
    with pytest.raises(ValueError, match="yyyyMMddTHHmmss"):
        layer.write("t", spark.range(1), "../latest")


def test_layer_paths_can_be_overridden(spark):
    lake = Lake.at(spark, "/lake", output="/elsewhere/gold")
    assert (lake.raw.root.path, lake.output.root.path) == (
        "/lake/raw",
        "/elsewhere/gold",
    )
