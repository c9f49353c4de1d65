"""Tests that physical query plans scale to large tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plantlake.operators.joins import lookup
from plantlake.plant import open_plant
from plantlake.reports.signals import rolling_outlier_readings, sensor_silence_gaps
from plantlake.reports.telemetry import top_anomalous_sensors
from plantlake.session import run_concurrently, materialize, new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.payloads import Runs


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_report_filters_are_pushed_down_to_readings_scan(at_scale, sample_dir, plan_of):
    plan = plan_of(top_anomalous_sensors(at_scale, sample_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: .*is_anomaly.*", plan)
    assert "EqualTo(is_anomaly,true)" in pushed_filters
    assert "GreaterThanOrEqual(timestamp,2025-01-01)" in pushed_filters


def test_reverse_scan_reads_latest_run_first(spark, sample_dir, plan_of):
    batches = list(Runs(Delivery(spark, sample_dir).payloads()).backwards())
    assert [batch.select("run_at").distinct().count() for batch in batches] == [
        1,
        1,
        2,
        1,
    ]
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_at,2025-04-05", plan_of(batches[0])
    )


def test_cleaning_uses_one_scan_and_one_shuffle_at_any_scale(
    spark, at_scale, sample_dir, plan_of
):
    for session in (spark, at_scale):
        plan = plan_of(
            open_plant(session, sample_dir).clean("sensor_readings"), "simple"
        )
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_rolling_outliers_scan_materialized_projection_twice(
    at_scale, sample_dir, plan_of
):
    outliers_df = rolling_outlier_readings(at_scale, sample_dir)
    assert not any("sensor_readings" in file for file in outliers_df.inputFiles())
    assert len(re.findall("ReadSchema: .*value:double", plan_of(outliers_df))) == 2


@pytest.mark.parametrize("name", ["fact_alerts", "fact_production", "fact_quality"])
def test_dimension_joins_do_not_force_broadcast(at_scale, sample_dir, plan_of, name):
    plan = plan_of(open_plant(at_scale, sample_dir).fact(name, "line_sk"))
    assert "Join" in plan and not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_lookup_splits_skewed_join_key_across_tasks(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    events_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = session.range(1000).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup(
        events_df.withColumn("padding", F.md5(F.hex("id"))), counts_df, "key"
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df, "simple")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, sample_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    for df in (
        materialize(spark.range(3), "numbers"),
        sensor_silence_gaps(spark, sample_dir),
    ):
        assert df.inputFiles() and all(
            checkpoint_dir in file for file in df.inputFiles()
        )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_run_concurrently_raises_only_after_other_jobs_finish(spark):
    completed_counts = []

    def job(divisor: int) -> None:
        completed_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 2])
    assert sorted(completed_counts) == [5, 10]
