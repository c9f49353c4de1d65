"""Tests for the ETL phases, individually and as the daily job, using synthetic API responses."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from plantlake.functions.times import Period
from plantlake.operators.cleaning import CLEANERS
from plantlake.operators.dimensions import NUMBERED_DIMENSIONS
from plantlake.plans import daily
from plantlake.plans.corrections import upsert_alerts
from plantlake.plans.daily import Retries, daily_etl_run, run_daily
from plantlake.plans.extract import (
    LateRecordsError,
    NoRecordsError,
    extract,
    extract_payloads_to_raw,
    read_latest_versions,
)
from plantlake.plans.load import load, find_stale_facts
from plantlake.plans.tables import dim_sensor, refresh_dimension, refresh_fact
from plantlake.plans.transform import transform
from plantlake.plant import StaleKeysError, StoredPlant
from plantlake.reports.alerts import alert_sla_by_type
from plantlake.schemas import API_ONLY_TABLES, RAW_TABLES
from plantlake.sources.layers import Lake, NoVersionError
from plantlake.sources.locations import Location
from plantlake.sources.undeclared import UndeclaredTables
from plantlake.twin_sql import with_reference_ctes
from tests.comparing import query_duckdb, assert_same_rows, connect_duckdb, collect_rows
from tests.deliveries import (
    add_file,
    body,
    write_delivery,
    get_file_mtimes,
    make_df,
    make_reading,
    responses,
)

MONDAY = datetime(2025, 4, 7)
TUESDAY = datetime(2025, 4, 8)
NO_DELAY_RETRIES = Retries(times=2, pause=timedelta(0))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


def create_shift_run_payloads(spark, *start_times: datetime):
    runs = {
        start_time: [body(shifts=[{"shift_id": start_time.day}])]
        for start_time in start_times
    }
    return make_df(spark, "api_payloads", responses(runs))


def test_extract_lands_unknown_tables_and_reports_runs_without_records(spark, lake):
    runs = {
        MONDAY: [body(shifts=[{}], tools=[{"a": 1}], alerts=[], sensors=None)],
        TUESDAY: ["{"],
    }
    extraction = extract(make_df(spark, "api_payloads", responses(runs)), lake.raw)
    assert extraction.landed == {
        "shifts": ["20250407T000000"],
        "undeclared": ["20250407T000000"],
    }
    assert extraction.failed_runs == ["20250408T000000"]
    assert collect_rows(UndeclaredTables(lake.raw).read("tools").select("a")) == [(1,)]


def test_extract_lands_only_missing_versions(spark, lake):
    lake.raw.write(
        "shifts", make_df(spark, "shifts", [dict(shift_id=7)]), "20250407T000000"
    )
    mtimes_before = get_file_mtimes(lake.raw.root.path)
    payloads = create_shift_run_payloads(spark, MONDAY, TUESDAY)
    assert extract(payloads, lake.raw).landed == {"shifts": ["20250408T000000"]}
    assert extract(payloads, lake.raw).landed == {}
    assert mtimes_before.items() <= get_file_mtimes(lake.raw.root.path).items()
    assert lake.raw.read_history("shifts").count() == 2


def test_late_arriving_response_is_merged_or_reported(spark, lake, tmp_path):
    first_body, late_body, next_run_body = (
        body(alerts=[{"alert_id": i}]) for i in (1, 2, 3)
    )
    payloads = responses({MONDAY: [first_body, late_body], TUESDAY: [next_run_body]})
    data_dir = write_delivery(tmp_path / "in", api_payloads=payloads[:1])
    lake_dir = str(tmp_path / "lake")
    assert upsert_alerts(spark, data_dir, str(tmp_path / "alerts")).count() == 1
    assert extract_payloads_to_raw(spark, data_dir, lake_dir).first().status == "landed"

    add_file(data_dir, "api_payloads", payloads[1:])
    assert upsert_alerts(spark, data_dir, str(tmp_path / "alerts")).count() == 3
    assert_same_rows(
        extract_payloads_to_raw(spark, data_dir, lake_dir).drop("table_name"),
        [("20250407T000000", 1, "incomplete"), ("20250408T000000", 1, "landed")],
    )
    with pytest.raises(LateRecordsError, match="20250407T000000"):
        read_latest_versions(spark, data_dir, lake_dir)


def test_landing_and_exporting_rename_only_marker_files(spark, lake, monkeypatch):
    original_move_to = Location.move_to
    is_folder_flags = []

    def spy_move_to(source: Location, target: Location) -> None:
        is_folder_flags.append(source.is_folder())
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", spy_move_to)
    run_daily(create_shift_run_payloads(spark, MONDAY, TUESDAY), lake)
    load(lake)
    assert is_folder_flags and not any(is_folder_flags)
    assert lake.exports.read("dim_shift").count() == 1


def test_transform_skips_tables_with_missing_sources_and_applies_options(spark, lake):
    tables = {
        "sensor_readings": [
            make_reading(i, f"{2018 + i}-06-01 10:00:00") for i in (1, 2, 3)
        ],
        "sensors": [dict(sensor_id=1)],
        "machines": [dict(machine_id=1)],
        "production_lines": [],
        "maintenance_logs": [dict(log_id=1, machine_id=1)],
    }
    raw_dfs = {name: make_df(spark, name, rows) for name, rows in tables.items()}
    custom_cleaner = CLEANERS["sensor_readings"].extended(
        lambda df: df.filter("reading_id < 3")
    )
    cleaners = {**CLEANERS, "sensor_readings": custom_cleaner}
    gold_dfs = transform(
        lake, raw_dfs, cleaners=cleaners, calendar=Period.of_year(2019)
    )

    assert lake.processed.tables() == sorted(tables)
    assert lake.output.tables() == sorted(gold_dfs)
    assert [name for name in gold_dfs if name.startswith("fact")] == [
        "fact_sensor_readings"
    ]
    fact_df = lake.output.read("fact_sensor_readings")
    assert_same_rows(
        fact_df.select("sensor_reading_sk", "date_sk"), [(1, 20190601), (2, None)]
    )
    assert all("date_sk=" in file for file in fact_df.inputFiles())
    assert gold_dfs["dim_date"].first().date_actual == date(2019, 1, 1)


def test_reports_do_not_mix_surrogate_keys_across_transform_runs(
    spark, lake, tmp_path, monkeypatch
):
    def transform_alerts(*alert_types: str) -> None:
        defaults = dict(severity="low", triggered_at=MONDAY)
        alerts = [
            dict(defaults, alert_id=i, alert_type=name)
            for i, name in enumerate(alert_types)
        ]
        tables = dict(alerts=alerts, sensors=[], machines=[], production_lines=[])
        transform(
            lake, {name: make_df(spark, name, rows) for name, rows in tables.items()}
        )

    def get_reported_alert_types() -> set[str]:
        return {
            row[0]
            for row in collect_rows(alert_sla_by_type(spark, str(tmp_path / "lake")))
        }

    transform_alerts("overheat")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "plantlake.plans.transform.build_facts", Mock(side_effect=OSError)
        )
        transform_alerts("jam", "overheat")
    assert lake.output.read("dim_alert_type").count() == 2
    assert get_reported_alert_types() == {"overheat"}
    transform_alerts("jam", "overheat")
    assert get_reported_alert_types() == {"jam", "overheat"}


@pytest.mark.parametrize(
    "fact, key, dimension",
    [
        ("fact_quality", "product_sk", "dim_product"),
        ("fact_alerts", "alert_type_sk", "dim_alert_type"),
        ("fact_maintenance", "maintenance_type_sk", "dim_maintenance_type"),
    ],
)
def test_reassigned_surrogate_keys_do_not_mislabel_facts(
    spark, lake, tmp_path, fact, key, dimension
):
    def write_source_tables(*labels: str) -> str:
        members = list(enumerate(labels))
        return write_delivery(
            tmp_path / "".join(labels),
            quality_checks=[dict(check_id=1, order_id=0)],
            production_orders=[
                dict(order_id=i, product_code=label) for i, label in members
            ],
            alerts=[
                dict(alert_id=i, alert_type=label, severity="low")
                for i, label in members
            ],
            maintenance_logs=[
                dict(log_id=i, maintenance_type=label) for i, label in members
            ],
        )

    refresh_fact(spark, write_source_tables("B"), str(tmp_path / "lake"), fact)
    refresh_dimension(
        spark, write_source_tables("B", "C"), str(tmp_path / "lake"), dimension
    )
    assert find_stale_facts(lake.output) == []
    refresh_dimension(
        spark, write_source_tables("B", "A"), str(tmp_path / "lake"), dimension
    )
    assert find_stale_facts(lake.output) == [(fact, dimension)]

    plant = StoredPlant(lake)
    join_key = NUMBERED_DIMENSIONS[dimension].key
    joined_df = (
        plant.fact(fact, key).toDF(join_key).join(plant.dimension(dimension), join_key)
    )
    assert [row[1] for row in collect_rows(joined_df)] == ["B"]
    with pytest.raises(StaleKeysError, match=dimension):
        StoredPlant(lake).create_views([dimension, fact])


def test_dimension_omits_columns_missing_from_source(spark, tmp_path):
    sensors_df = make_df(spark, "sensor_id bigint, unit string", [(1, "rpm")])
    sensors_df.write.parquet(str(tmp_path / "sensors.parquet"))
    assert dim_sensor(spark, str(tmp_path)).columns == [
        "sensor_sk",
        "sensor_id",
        "unit",
    ]


def test_load_exports_latest_version_of_each_stored_table(spark, lake):
    lake.output.write("fact_sales", spark.range(5))
    lake.output.write("fact_sales", spark.range(2))
    assert load(lake) == {"fact_sales": lake.exports.folder("fact_sales").path}
    assert lake.exports.read("fact_sales").count() == 2


def test_load_fails_before_exporting_if_a_table_has_no_data(spark, lake, tmp_path):
    lake.output.write("dim_date", spark.range(1))
    (tmp_path / "lake" / "output" / "fact_sales").mkdir()
    with pytest.raises(NoVersionError, match="fact_sales"):
        load(lake)
    assert lake.exports.tables() == []


def test_new_run_adds_versions_and_restart_skips_completed_phases(spark, lake):
    assert run_daily(create_shift_run_payloads(spark, MONDAY), lake) == [
        "extract",
        "transform",
        "load",
    ]
    mtimes_before = get_file_mtimes(lake.output.root.path)
    assert run_daily(create_shift_run_payloads(spark, MONDAY), lake) == []
    assert run_daily(create_shift_run_payloads(spark, MONDAY, TUESDAY), lake) == [
        "extract",
        "transform",
        "load",
    ]
    assert mtimes_before.items() < get_file_mtimes(lake.output.root.path).items()
    assert len(lake.output.versions("dim_shift")) == 2
    assert collect_rows(lake.exports.read("dim_shift").select("shift_id")) == [("8",)]


def test_failed_phase_is_retried_and_blocks_downstream_phases(spark, lake, monkeypatch):
    failing_transform = Mock(side_effect=OSError("storage is down"))
    payloads = create_shift_run_payloads(spark, MONDAY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "transform", failing_transform)
        run_daily(payloads, lake, NO_DELAY_RETRIES)
    assert failing_transform.call_count == 3
    assert lake.exports.tables() == []
    assert run_daily(payloads, lake, NO_DELAY_RETRIES) == ["transform", "load"]


def test_daily_job_fails_without_records(spark, lake):
    with pytest.raises(NoRecordsError):
        run_daily(
            make_df(spark, "api_payloads", responses({MONDAY: [body()]})),
            lake,
            NO_DELAY_RETRIES,
        )


def test_daily_job_matches_transform_of_latest_versions(
    spark, awkward_dir, awkward_tables, tmp_path
):
    add_file(tmp_path, "api_payloads", awkward_tables["api_payloads"])
    for name in RAW_TABLES.keys() - API_ONLY_TABLES:
        latest_sql = f"""SELECT * EXCLUDE (run_at, version) FROM delivered_{name}
            QUALIFY version = max(version) OVER ()"""
        connect_duckdb(awkward_dir).execute(
            f"COPY ({with_reference_ctes(latest_sql)}) TO '{tmp_path}/{name}.parquet'"
        )
    expected = query_duckdb(
        str(tmp_path),
        """SELECT 'raw', table_name, raw_rows FROM clean_raw_to_silver
        UNION ALL SELECT 'processed', table_name, silver_rows FROM clean_raw_to_silver
        UNION ALL SELECT 'output', table_name, row_count FROM transform_raw_to_gold
        UNION ALL SELECT 'exports', table_name, row_count FROM transform_raw_to_gold""",
    )
    assert len(expected) == 2 * 14 + 2 * 17
    assert_same_rows(daily_etl_run(spark, awkward_dir), expected)
