"""Tests that table maintenance jobs are incremental, idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import datetime

import pytest

from plantlake.plans import validation
from plantlake.plans.corrections import (
    upsert_by_id,
    reprocess_production_days,
    upsert_alerts,
)
from plantlake.plans.retention import (
    partitioned_fact_scan,
    retain_recent_readings,
    store_readings_by_date,
)
from plantlake.plans.rollups import rollup_production_weekly
from plantlake.plant import open_plant
from plantlake.sources.layers import Layer
from plantlake.sources.partitioned import PartitionedTable
from tests.comparing import assert_matches_reference_sql, assert_same_rows, collect_rows
from tests.deliveries import (
    add_file,
    write_delivery,
    get_file_mtimes,
    make_df,
    make_reading,
)

READINGS = [
    make_reading(1, "2024-12-31 23:59:59", is_anomaly=True),
    make_reading(2, "2024-12-31 01:00:00"),
    make_reading(3, "2025-01-01 00:00:00"),
    make_reading(4, "2025-06-01 00:00:00"),
    make_reading(5, "n/a"),
]
DETAIL_ROWS = [("detail", day, 1, 1, 0) for day in (20250101, 20250601, None)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    ddl = "id bigint, day bigint, units bigint"
    table = PartitionedTable(spark, str(tmp_path), ddl, "day")
    table.commit(
        make_df(spark, ddl, [(1, 1, 10), (2, 2, 20), (3, 3, 30), (4, None, 40)])
    )
    unaffected_files = table.read({"3"}).inputFiles()
    updates = [(1, 2, 11), (1, 2, 12), (4, 4, 41), (5, None, 50)]
    upsert_by_id(table, make_df(spark, ddl, updates), "id")
    assert_same_rows(table.read(), [*updates, (2, 2, 20), (3, 3, 30)])
    assert table.partitions == {"2", "3", "4", None}
    assert table.read({"3"}).inputFiles() == unaffected_files


def test_reprocessing_is_idempotent(spark, awkward_dir, tmp_path):
    reprocess_production_days(spark, awkward_dir, str(tmp_path))
    rerun_df = reprocess_production_days(spark, awkward_dir, str(tmp_path))
    assert_matches_reference_sql(rerun_df, "reprocess_production_days", awkward_dir)


def test_upsert_alerts_handles_out_of_order_runs(spark, awkward_tables, tmp_path):
    data_dir = write_delivery(tmp_path / "in", alerts=awkward_tables["alerts"])
    for day in (5, 2, 3, 4):
        run_payloads = [
            row for row in awkward_tables["api_payloads"] if row["run_at"].day == day
        ]
        add_file(data_dir, "api_payloads", run_payloads)
        merged_df = upsert_alerts(spark, data_dir, str(tmp_path / "alerts"))
    assert_matches_reference_sql(merged_df, "upsert_alerts", data_dir)


def test_fact_scan_prunes_partitions_outside_requested_week(spark, tmp_path):
    data_dir = write_delivery(tmp_path / "in", sensor_readings=READINGS)
    lake_dir = str(tmp_path / "lake")
    week_df = partitioned_fact_scan(spark, data_dir, lake_dir)
    assert Layer(spark, f"{lake_dir}/output").read(
        "fact_sensor_readings"
    ).count() == len(READINGS)
    pruned_files = [
        file
        for file in get_file_mtimes(lake_dir)
        if "date_sk=20250101" not in str(file)
    ]
    assert len(pruned_files) == 3
    for file in pruned_files:
        file.write_text("Ruined on purpose: reading this would fail.")
    assert_same_rows(week_df, [(20250101, None, 1, 0, 95.0)])


def test_retention_resumes_interrupted_run_and_merges_late_readings(
    spark, tmp_path, monkeypatch
):
    data_dir = write_delivery(tmp_path / "in", sensor_readings=READINGS)
    target_dir = str(tmp_path / "tiers")
    original_commit = PartitionedTable.commit

    def fail_on_partition_drop(table, rows=None, replacing=(), note=None):
        if rows is None:
            raise OSError("stopped")
        original_commit(table, rows, replacing, note)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "commit", fail_on_partition_drop)
        retain_recent_readings(spark, data_dir, target_dir)
    for _ in range(2):
        tiers_df = retain_recent_readings(spark, data_dir, target_dir)
        assert_same_rows(tiers_df, [*DETAIL_ROWS, ("history", 20241231, 1, 2, 1)])

    late_dir = write_delivery(
        tmp_path / "late", sensor_readings=[make_reading(6, datetime(2024, 12, 31, 5))]
    )
    detail_table = store_readings_by_date(spark, data_dir, f"{target_dir}/detail")
    detail_table.append(open_plant(spark, late_dir).fact("fact_sensor_readings"))
    tiers_df = retain_recent_readings(spark, data_dir, target_dir)
    assert_same_rows(tiers_df, [*DETAIL_ROWS, ("history", 20241231, 1, 3, 1)])


def test_daily_and_weekly_rollup_totals_match(spark, awkward_dir, tmp_path):
    weekly_df = rollup_production_weekly(spark, awkward_dir, str(tmp_path))
    daily_df = Layer(spark, str(tmp_path)).read("production_daily")
    measures = ("output_rows", "units_produced", "units_defective", "downtime_minutes")
    assert collect_rows(daily_df.groupBy().sum(*measures)) == collect_rows(
        weekly_df.groupBy().sum(*measures)
    )


def test_validation_stores_every_raw_row_unchanged(at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr(validation, "COPIES_PER_PIECE", 4)
    raw_rows = READINGS + [READINGS[0]] * 10 + [make_reading(None, "n/a")] * 2
    master_tables = dict(sensors=[dict(sensor_id=1)], machines=[dict(machine_id=1)])
    data_dir = write_delivery(
        tmp_path / "in", sensor_readings=raw_rows, **master_tables
    )
    summary_df = validation.validate_readings(at_scale, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        summary_df,
        [(1, "ok", 4), (1, "bad_time", 1), (1, "null_id", 1), (1, "repeat", 11)],
    )
    accepted_df, quarantine_df = (
        at_scale.read.parquet(str(tmp_path / "out" / f"outcome={outcome}"))
        for outcome in ("accepted", "quarantine")
    )
    assert accepted_df.count() == 4
    stored_df = accepted_df.union(quarantine_df).drop("verdict")
    assert_same_rows(
        stored_df, collect_rows(make_df(at_scale, "sensor_readings", raw_rows))
    )
