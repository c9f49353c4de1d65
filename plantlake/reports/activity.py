"""Activity reports: fact tables aggregated by date and by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import safe_divide, sums
from plantlake.operators.joins import union_by_name
from plantlake.plant import open_plant

_COUNT_COLUMN_BY_FACT = {
    "fact_production": "output_rows",
    "fact_quality": "checks",
    "fact_sensor_readings": "readings",
    "fact_maintenance": "maintenance_jobs",
    "fact_alerts": "alert_count",
}


def activity_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact table's row count for every day in the date dimension.

    A day on which one fact is empty while the others are not suggests a missing delivery.
    """
    plant = open_plant(spark, data_dir)
    partials = (
        plant.subtotals(fact, ["date_sk"], {name: F.count("*")})
        for fact, name in _COUNT_COLUMN_BY_FACT.items()
    )
    daily_counts = (
        union_by_name(*partials)
        .groupBy("date_sk")
        .agg(*sums(*_COUNT_COLUMN_BY_FACT.values()))
    )
    return plant.dimension("dim_date").join(daily_counts, "date_sk", "left").fillna(0)


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading, anomaly and alert counts and alert response metrics per hour of day.

    Hours with slower resolution or more unacknowledged alerts indicate understaffing.
    """
    plant = open_plant(spark, data_dir)
    resolution_minutes = F.when(
        F.col("resolution_time_min") >= 0, F.col("resolution_time_min")
    )
    reading_aggs = {"readings": F.count("*"), "anomalies": F.count_if("is_anomaly")}
    alert_aggs = {
        "alert_count": F.count("*"),
        "unacknowledged": F.count_if(~F.col("acknowledged_flag")),
        "resolved": F.count(resolution_minutes),
        "minutes": F.sum(resolution_minutes),
    }
    partials = union_by_name(
        plant.subtotals("fact_sensor_readings", ["time_sk"], reading_aggs),
        plant.subtotals("fact_alerts", ["time_sk"], alert_aggs),
    )
    hourly_df = partials.groupBy("time_sk").agg(*sums(*reading_aggs, *alert_aggs))
    hourly_df = plant.dimension("dim_time").join(hourly_df, "time_sk", "left").fillna(0)
    return hourly_df.withColumn(
        "mean_resolution_min", safe_divide("minutes", "resolved")
    ).drop("minutes")
