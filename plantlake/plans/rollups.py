"""Pre-aggregated tables that dashboards query instead of the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import alias_columns, present, sums, weighted_mean
from plantlake.functions.times import key_to_date
from plantlake.operators.joins import union_by_name
from plantlake.plant import open_plant
from plantlake.session import new_scratch_path
from plantlake.sources.layers import Layer

SENSOR_DAY_KEYS = ("date_sk", "sensor_sk", "machine_sk", "line_sk")

_PRODUCTION_KEYS = ("factory_sk", "line_sk", "product_sk")
_PRODUCTION_SUM_COLUMNS = ("units_produced", "units_defective", "downtime_minutes")


def _open_aggregates_layer(spark: SparkSession, target_dir: str | None) -> Layer:
    return Layer(spark, target_dir or new_scratch_path(spark, "aggregates"))


def _sensor_day_aggregates() -> dict[str, Column]:
    return {
        "readings": F.count("*"),
        "value_count": F.count("value"),
        "anomalies": F.count_if("is_anomaly"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "avg_value": F.avg("value"),
        "avg_quality": F.avg("quality_score"),
        "quality_count": F.count("quality_score"),
    }


def rollup_sensor_days(readings_df: DataFrame) -> DataFrame:
    """Aggregate the readings fact to one row per day, sensor, machine and line."""
    return readings_df.groupBy(*SENSOR_DAY_KEYS).agg(
        *alias_columns(_sensor_day_aggregates())
    )


def merge_sensor_days(days: DataFrame) -> DataFrame:
    """Merge partial ``rollup_sensor_days`` aggregates per key, as if computed in a single pass."""
    return days.groupBy(*SENSOR_DAY_KEYS).agg(
        *sums("readings", "value_count", "anomalies"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        weighted_mean("avg_value", "value_count").alias("avg_value"),
        weighted_mean("avg_quality", "quality_count").alias("avg_quality"),
        *sums("quality_count"),
    )


def rollup_sensor_daily(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one row per sensor and day, the grain used for long-term retention of readings."""
    plant = open_plant(spark, data_dir)
    daily_df = merge_sensor_days(
        plant.subtotals(
            "fact_sensor_readings", SENSOR_DAY_KEYS, _sensor_day_aggregates()
        )
    )
    return (
        _open_aggregates_layer(spark, target_dir)
        .write("sensor_daily", daily_df)
        .drop("quality_count")
    )


def rollup_production_weekly(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write daily and weekly production rollups by factory, line and product.

    Weeks start on Monday and are derived from the daily table, which stores the count for each mean
    so that the weekly mean weights every shift equally.
    """
    aggregates_layer = _open_aggregates_layer(spark, target_dir)
    production_df = open_plant(spark, data_dir).fact(
        "fact_production",
        "date_sk",
        *_PRODUCTION_KEYS,
        *_PRODUCTION_SUM_COLUMNS,
        "efficiency_percentage",
    )
    daily_df = (
        production_df.filter(present("date_sk"))
        .groupBy("date_sk", *_PRODUCTION_KEYS)
        .agg(
            F.count("*").alias("output_rows"),
            *sums(*_PRODUCTION_SUM_COLUMNS),
            F.avg("efficiency_percentage").alias("avg_efficiency"),
            F.count("efficiency_percentage").alias("efficiency_count"),
        )
    )
    weekly_df = (
        aggregates_layer.write("production_daily", daily_df)
        .groupBy(F.trunc(key_to_date(), "week").alias("week_start"), *_PRODUCTION_KEYS)
        .agg(
            F.sum("output_rows").alias("output_rows"),
            F.count("*").alias("active_days"),
            *sums(*_PRODUCTION_SUM_COLUMNS),
            weighted_mean("avg_efficiency", "efficiency_count").alias("avg_efficiency"),
        )
    )
    return aggregates_layer.write("production_weekly", weekly_df)


def line_daily_scorecard(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one row per line and day with the main metrics from all five fact tables."""
    plant = open_plant(spark, data_dir)
    group_keys = ("date_sk", "line_sk")
    metrics_by_fact = {
        "fact_production": {
            "units_produced": F.sum("units_produced"),
            "units_defective": F.sum("units_defective"),
        },
        "fact_quality": {
            "checks": F.count("*"),
            "failed_checks": F.count_if(~F.col("check_passed")),
        },
        "fact_sensor_readings": {
            "readings": F.count("*"),
            "anomalies": F.count_if("is_anomaly"),
        },
        "fact_alerts": {"alert_count": F.count("*")},
        "fact_maintenance": {"maintenance_cost": F.sum("cost_amount")},
    }
    subtotals_df = union_by_name(
        *(
            plant.subtotals(fact, group_keys, metrics_by_fact[fact])
            for fact in metrics_by_fact
        )
    )
    metric_columns = subtotals_df.drop(*group_keys).columns
    scorecard_df = (
        subtotals_df.filter(present(*group_keys))
        .groupBy(*group_keys)
        .agg(*sums(*metric_columns))
        .fillna(0)
    )
    return _open_aggregates_layer(spark, target_dir).write(
        "line_daily_scorecard", scorecard_df
    )
