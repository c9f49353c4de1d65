"""Star schema reports combining sensor readings with machines, lines, alerts and production.

Readings are always aggregated before they are joined or unioned with another table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import present, safe_divide, sums, weighted_mean
from plantlake.functions.times import Period, key_to_date
from plantlake.operators.joins import lookup, union_by_name
from plantlake.plant import Plant, open_plant

FIRST_WEEK = Period.starting(date(2025, 1, 1), days=7)

# Differences below this are floating-point noise.
_NOISE_TOLERANCE = 1e-9


def _join_machine_hours_to_line_days(plant: Plant, period: Period) -> DataFrame:
    """Join hourly reading aggregates per machine to its line's daily output and defect counts."""
    keys = ("date_sk", "time_sk", "machine_sk", "line_sk")
    hourly = plant.totals(
        "fact_sensor_readings",
        keys,
        period=period,
        readings=F.count("*"),
        values=F.count("value"),
        value_total=F.sum("value"),
    ).filter(present("machine_sk"))
    daily_output = (
        plant.fact(
            "fact_production", "date_sk", "line_sk", "units_defective", period=period
        )
        .groupBy("date_sk", "line_sk")
        .agg(
            F.count("*").alias("output_rows"),
            F.sum("units_defective").alias("line_day_defects"),
        )
    )
    return lookup(hourly, daily_output, "date_sk", "line_sk").withColumns(
        {
            "date_actual": key_to_date(),
            "hour_of_day": F.col("time_sk").cast("bigint"),
            "avg_sensor": safe_divide("value_total", "values"),
        }
    )


def sensor_defects_hourly(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK
) -> DataFrame:
    """Compute hourly sensor means and defects per machine name, matching a fact-to-fact join.

    That join pairs every reading with every output row for its line and day, so defects count once
    per reading. The fan-out is applied as a weight without materializing the pairs. For figures
    without this inflation, see ``sensor_defects_hourly_once``.
    """
    plant = open_plant(spark, data_dir)
    names = plant.dimension("dim_machine").groupBy("machine_sk", "machine_name").count()
    hourly = lookup(
        _join_machine_hours_to_line_days(plant, period),
        names,
        "machine_sk",
        how="inner",
    )
    dim_row_count = F.col("count")
    weight = F.coalesce("output_rows", F.lit(1.0)) * dim_row_count * F.col("values")
    return hourly.groupBy("date_actual", "hour_of_day", "machine_name").agg(
        weighted_mean("avg_sensor", weight).alias("avg_sensor"),
        F.sum(dim_row_count * F.col("readings") * F.col("line_day_defects")).alias(
            "defects"
        ),
    )


def sensor_defects_hourly_once(
    spark: SparkSession, data_dir: str, period: Period = FIRST_WEEK
) -> DataFrame:
    """Return hourly sensor means per machine with its line's daily defects, without fan-out."""
    return _join_machine_hours_to_line_days(open_plant(spark, data_dir), period).select(
        "date_actual",
        "hour_of_day",
        "machine_sk",
        "line_sk",
        "readings",
        "avg_sensor",
        "line_day_defects",
    )


def top_anomalous_sensors(
    spark: SparkSession, data_dir: str, year: int = 2025, top_n: int = 50
) -> DataFrame:
    """Return a year's top sensors by anomaly count, with line and machine, to prioritize inspection.

    Each anomaly counts once per matching pair of ``dim_sensor`` and ``dim_machine`` rows,
    reproducing the fan-out of a direct join.
    """
    plant = open_plant(spark, data_dir)
    anomalies = plant.subtotals(
        "fact_sensor_readings",
        ("sensor_sk", "machine_sk"),
        {
            "anomalies": F.count("*"),
            "score_total": F.sum("quality_score"),
            "scored": F.count("quality_score"),
        },
        where="is_anomaly",
        period=Period.of_year(year),
    )
    sensors = plant.dimension("dim_sensor").select("sensor_sk", "sensor_id")
    sensor_anomalies = lookup(anomalies, sensors, "sensor_sk", how="inner")
    group_keys = ("sensor_id", "line_id", "machine_name")
    return (
        lookup(
            sensor_anomalies, plant.dimension("dim_machine"), "machine_sk", how="inner"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("anomalies").alias("anomaly_count"),
            safe_divide(F.sum("score_total"), F.sum("scored")).alias("avg_quality"),
        )
        .orderBy(F.desc("anomaly_count"), *group_keys)
        .limit(top_n)
    )


def _correlation_with_defects(column: str) -> Column:
    """Return the Pearson correlation between ``column`` and ``defect_rate``.

    Returns null if either is effectively constant, as the result would be floating-point noise.
    """
    columns = (column, "defect_rate")
    has_variance = (
        F.least(*(F.max(name) - F.min(name) for name in columns)) >= _NOISE_TOLERANCE
    )
    stddev_product = F.stddev_pop(column) * F.stddev_pop("defect_rate")
    coefficient = F.when(
        has_variance, safe_divide(F.covar_pop(*columns), stddev_product)
    )
    return F.when(F.abs(coefficient) < _NOISE_TOLERANCE, 0.0).otherwise(coefficient)


def anomaly_defect_correlation(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Correlate each sensor's daily mean and anomaly rate with its line's defect rate."""
    plant = open_plant(spark, data_dir)
    keys = ("sensor_sk", "line_sk", "date_sk")
    daily_sensor_stats = plant.totals(
        "fact_sensor_readings",
        keys,
        where=present("date_sk", "value"),
        readings=F.count("*"),
        value_total=F.sum("value"),
        anomalies=F.count_if("is_anomaly"),
    )
    daily_sensor_stats = daily_sensor_stats.filter(present(*keys)).selectExpr(
        *keys,
        "value_total / readings AS mean_value",
        "anomalies / readings AS anomaly_share",
    )
    daily_defect_rates = (
        plant.fact(
            "fact_production", "line_sk", "date_sk", "units_produced", "units_defective"
        )
        .filter((F.col("units_produced") > 0) & present("units_defective"))
        .groupBy("line_sk", "date_sk")
        .agg((F.sum("units_defective") / F.sum("units_produced")).alias("defect_rate"))
    )
    return (
        lookup(
            daily_sensor_stats, daily_defect_rates, "line_sk", "date_sk", how="inner"
        )
        .groupBy("sensor_sk", "line_sk")
        .agg(
            F.count("*").alias("day_count"),
            _correlation_with_defects("mean_value").alias("value_corr"),
            _correlation_with_defects("anomaly_share").alias("anomaly_corr"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each line's readings, anomalies and alerts by time of day and peak-hour flag."""
    plant = open_plant(spark, data_dir)
    keys = ("line_sk", "time_sk")
    has_date = present("date_sk")
    reading_aggs = {"readings": F.count("*"), "anomalies": F.count_if("is_anomaly")}
    alert_aggs = {"alert_count": F.count("*")}
    hourly_counts = union_by_name(
        plant.subtotals("fact_sensor_readings", keys, reading_aggs, has_date),
        plant.subtotals("fact_alerts", keys, alert_aggs, has_date),
    )
    # Broadcast the time dimension, which has only 24 rows.
    dim_time = F.broadcast(plant.dimension("dim_time"))
    totals = (
        hourly_counts.filter(present(*keys))
        .join(dim_time, "time_sk")
        .groupBy("line_sk", "time_of_day", "is_peak_hour")
        .agg(*sums(*reading_aggs, *alert_aggs))
        .fillna(0)
    )
    line_alerts = F.sum("alert_count").over(Window.partitionBy("line_sk"))
    return totals.withColumns(
        {
            "anomaly_share": safe_divide("anomalies", "readings"),
            "share_of_line_alerts": safe_divide("alert_count", line_alerts),
        }
    )
