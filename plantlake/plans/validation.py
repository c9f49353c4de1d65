"""Validation of raw readings: invalid rows are quarantined with a reason instead of dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.times import CALENDAR
from plantlake.operators.cleaning import with_reading_time
from plantlake.operators.joins import lookup, union_by_name
from plantlake.plant import open_plant
from plantlake.session import spread, write_and_reload, new_scratch_path

# Maximum number of copies of a row that a task generates per chunk.
COPIES_PER_PIECE = 10_000


def _replicate_rows(counted: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, splitting large counts across tasks to avoid skew."""
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_PIECE))
    chunks = spread(counted.withColumn("_start", F.explode(offsets)))
    chunk_size = F.least(
        F.col(count_col) - F.col("_start"), F.lit(COPIES_PER_PIECE)
    ).cast("int")
    exploded = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    )
    return exploded.drop(count_col, "_start", "_copy")


def with_verdicts(
    readings: DataFrame, sensors: DataFrame, machines: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column to every raw reading: the first failed check, or ``ok``."""

    def get_known_keys(master_df: DataFrame, key: str) -> DataFrame:
        return master_df.select(key, F.lit(True).alias(f"known_{key}")).distinct()

    counted = readings.groupBy(readings.columns).count()
    # Both branches reference the count so that they reuse the same full-row deduplication shuffle.
    deduplicated = counted.filter(F.col("count") > 0).drop("count")
    duplicates = counted.filter(F.col("count") > 1).withColumn(
        "count", F.col("count") - 1
    )
    enriched = lookup(
        with_reading_time(deduplicated),
        get_known_keys(sensors, "sensor_id"),
        "sensor_id",
    )
    enriched = lookup(enriched, get_known_keys(machines, "machine_id"), "machine_id")
    verdict = (
        F.when(F.isnull("reading_id"), "null_id")
        .when(F.isnull("reading_time"), "bad_time")
        .when(~CALENDAR.covers("reading_time"), "date_out_of_range")
        .when(F.isnull("known_sensor_id"), "unknown_sensor")
        .when(F.isnull("known_machine_id"), "unknown_machine")
        .otherwise("ok")
    )
    return union_by_name(
        enriched.select(*readings.columns, verdict.alias("verdict")),
        _replicate_rows(duplicates, "count").withColumn("verdict", F.lit("repeat")),
    )


def validate_readings(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split raw readings into accepted and quarantined rows, and count the verdicts per sensor.

    Both outputs are written in a single pass, as the ``outcome=accepted`` and
    ``outcome=quarantine`` partitions of the new directory ``target_dir``.
    """
    plant = open_plant(spark, data_dir)
    df = with_verdicts(
        plant.raw("sensor_readings"), plant.raw("sensors"), plant.raw("machines")
    )
    outcome = F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
    path = target_dir or new_scratch_path(spark, "validated")
    stored_df = write_and_reload(
        df.withColumn("outcome", outcome), path, partition_by="outcome"
    )
    return stored_df.groupBy("sensor_id", "verdict").agg(
        F.count("*").alias("row_count")
    )
