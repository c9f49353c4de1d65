"""Partition-pruned scans and data retention for the date-partitioned readings fact table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.times import Period, date_to_key
from plantlake.operators.joins import union_by_name
from plantlake.operators.readings import flagged
from plantlake.plans.rollups import merge_sensor_days, rollup_sensor_days
from plantlake.plant import open_plant
from plantlake.session import new_scratch_path
from plantlake.sources.layers import Lake
from plantlake.sources.partitioned import PartitionedTable


def store_readings_by_date(
    spark: SparkSession, data_dir: str, path: str
) -> PartitionedTable:
    """Open the date-partitioned table at ``path``, loading the full readings fact if it is new."""
    readings_df = open_plant(spark, data_dir).fact("fact_sensor_readings")
    table = PartitionedTable(spark, path, readings_df.schema, "date_sk")
    if table.revision == 0:
        table.commit(readings_df)
    return table


def partitioned_fact_scan(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    period: Period = Period.starting(date(2025, 1, 1), days=7),
) -> DataFrame:
    """Write the readings fact and aggregate ``period`` by date and line using partition pruning."""
    readings_df = open_plant(spark, data_dir).fact("fact_sensor_readings")
    output_layer = Lake.at(spark, lake_dir).output
    return (
        output_layer.write("fact_sensor_readings", readings_df, partition_by="date_sk")
        .filter(period.covers_key())
        .groupBy("date_sk", "line_sk")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_anomaly").alias("anomalies"),
            F.avg("quality_score").alias("avg_quality"),
        )
    )


def expire_detail(
    detail_table: PartitionedTable,
    history_table: PartitionedTable,
    as_of: date,
    retention_days: int,
) -> None:
    """Archive detail rows from before the last ``retention_days`` days as daily history rollups.

    Rows with null or future dates are retained. The history table is committed first and records
    which detail folders it archived, so a run interrupted between the two commits resumes without
    double counting. Late-arriving readings for an expired date are merged into that date's rollups.
    """
    if archived_folders := set(history_table.note or ()) & set(
        detail_table.folders(detail_table.partitions)
    ):
        detail_table.commit(replacing=archived_folders, note=detail_table.note)

    cutoff_date_key = date_to_key(as_of - timedelta(days=retention_days - 1))
    expired_partitions = {
        day
        for day in detail_table.partitions
        if day is not None and int(day) < cutoff_date_key
    }
    if expired_partitions:
        expired_folders = detail_table.folders(expired_partitions)
        daily_df = rollup_sensor_days(detail_table.read(expired_partitions))
        if expired_partitions & history_table.partitions:
            history_table.rewrite(
                expired_partitions, daily_df, merge_sensor_days, note=expired_folders
            )
        else:
            history_table.commit(daily_df, note=expired_folders)
        detail_table.commit(replacing=expired_folders, note=detail_table.note)
    detail_table.free_retired()


def retain_recent_readings(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    as_of: date = date(2025, 3, 31),
    retention_days: int = 90,
) -> DataFrame:
    """Apply retention to a stored copy of the readings fact and return counts by tier and date."""
    root = target_dir or new_scratch_path(spark, "readings")
    detail_table = store_readings_by_date(spark, data_dir, f"{root}/detail")
    history_schema = rollup_sensor_days(detail_table.read(())).schema
    history_table = PartitionedTable(
        spark, f"{root}/history", history_schema, "date_sk"
    )
    expire_detail(detail_table, history_table, as_of, retention_days)

    detail_df = detail_table.read().select(
        F.lit("detail").alias("tier"),
        "date_sk",
        F.lit(1).alias("readings"),
        flagged().cast("int").alias("anomalies"),
    )
    history_df = history_table.read().select(
        F.lit("history").alias("tier"), "date_sk", "readings", "anomalies"
    )
    return (
        union_by_name(detail_df, history_df)
        .groupBy("tier", "date_sk")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("readings").alias("readings"),
            F.sum("anomalies").alias("anomalies"),
        )
    )
