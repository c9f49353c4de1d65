"""Tests that reports and SQL give the same results on a stored star schema and its source data."""

from __future__ import annotations

import pytest

from plantlake.catalogue import jobs
from plantlake.operators.facts import FACTS
from plantlake.plans.transform import transform
from plantlake.plant import StoredPlant, open_plant
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake
from tests.comparing import assert_matches_reference_sql, collect_rows


@pytest.fixture(scope="module")
def lake_dir(spark, awkward_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    transform(Lake.at(spark, root), Delivery(spark, awkward_dir).find_all())
    assert isinstance(open_plant(spark, root), StoredPlant)
    return root


@pytest.mark.parametrize(
    "name",
    [
        "alert_last_reading",
        "fact_orphans",
        "line_daily_scorecard",
        "line_oee",
        "peak_hour_profile",
        "production_kpis_by_line",
        "rollup_sensor_daily",
        "sensor_defects_hourly",
    ],
)
def test_report_on_stored_lake_matches_reference_sql(
    spark, lake_dir, awkward_dir, name
):
    assert_matches_reference_sql(jobs()[name](spark, lake_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name, measure",
    [
        ("alert_sla_by_type", "mean_resolution_min"),
        ("maintenance_cost_by_machine", "total_cost"),
        ("quality_problem_orders", "avg_defect_rate"),
        ("top_anomalous_sensors", "anomaly_count"),
    ],
)
def test_ranking_is_sorted_descending_with_nulls_last(
    spark, lake_dir, awkward_dir, name, measure
):
    ranking_df = jobs()[name](spark, lake_dir)
    assert_matches_reference_sql(ranking_df, name, awkward_dir)
    values = [row[measure] for row in ranking_df.collect()]
    sorted_non_nulls = sorted(
        (value for value in values if value is not None), reverse=True
    )
    assert values[: len(sorted_non_nulls)] == sorted_non_nulls


def test_date_filtered_report_prunes_partitions_of_default_lake(
    spark, lake_dir, capsys
):
    jobs()["alert_sla_by_type"](spark, lake_dir).explain("formatted")
    assert "PartitionFilters: [isnotnull(month_sk" in capsys.readouterr().out


def test_every_foreign_key_exists_in_its_dimension(spark, lake_dir):
    output = Lake.at(spark, lake_dir).output
    dimension_dfs = (output.read(name) for name in output.tables() if name not in FACTS)
    dimension_keys = {
        df.columns[0]: {row[0] for row in collect_rows(df)} for df in dimension_dfs
    }
    dimension_keys["maintenance_type_sk"] = dimension_keys["maint_type_sk"]
    for name, fact in FACTS.items():
        columns = zip(*collect_rows(output.read(name).select(fact.foreign_keys)))
        for key, values in zip(fact.foreign_keys, columns, strict=True):
            assert set(values) - {None} <= dimension_keys[key]


def test_plain_sql_fact_join_matches_weighted_report(spark, lake_dir, awkward_dir):
    open_plant(spark, lake_dir).create_views()
    actual_df = spark.sql("""SELECT date_actual, hour_of_day, machine_name,
            avg(value) AS avg_sensor, sum(units_defective) AS defects
        FROM fact_sensor_readings
        JOIN dim_machine USING (machine_sk)
        JOIN dim_date USING (date_sk)
        JOIN dim_time USING (time_sk)
        LEFT JOIN fact_production USING (date_sk, line_sk)
        WHERE date_sk BETWEEN 20250101 AND 20250107
        GROUP BY ALL""")
    assert_matches_reference_sql(actual_df, "sensor_defects_hourly", awkward_dir)
