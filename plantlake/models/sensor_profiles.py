"""Per-sensor baseline statistics for standardizing readings across different units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import present, safe_divide
from plantlake.operators.masters import get_sensor_limits
from plantlake.operators.readings import flagged, is_valid_measurement

# With fewer normal readings, sample statistics are unreliable, so the sensor's thresholds are used.
MIN_READINGS = 10

# The range between a sensor's thresholds is assumed to span this many standard deviations.
DEVIATIONS_IN_RANGE = 7


def sensor_profiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each sensor's limits and its unflagged readings' mean (centre) and stddev (spread)."""
    stats = (
        readings.filter(present("sensor_id") & is_valid_measurement() & ~flagged())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev("value").alias("sd"),
        )
        .filter((F.col("n") >= MIN_READINGS) & (F.col("sd") > 0))
    )
    low = F.col("lower_limit")
    high = F.col("upper_limit")
    return stats.join(get_sensor_limits(sensors), "sensor_id", "full").select(
        "sensor_id",
        F.coalesce("mean", (low + high) / 2).alias("centre"),
        F.coalesce("sd", F.abs(high - low) / DEVIATIONS_IN_RANGE).alias("spread"),
        low,
        high,
    )


def z_score() -> Column:
    """Return a reading's z-score against its sensor profile, or null if it cannot be computed."""
    return F.when(
        is_valid_measurement(), safe_divide(F.col("value") - F.col("centre"), "spread")
    )
