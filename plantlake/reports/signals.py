"""Per-sensor time series reports.

The data is skewed: one sensor may produce a third of all readings, so no job here sorts all of a
sensor's readings in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import present, safe_divide
from plantlake.functions.times import elapsed, time_bucket_start, utc_day
from plantlake.operators.clipping import sigma_clip
from plantlake.operators.joins import lookup
from plantlake.operators.masters import get_sensor_limits
from plantlake.operators.readings import (
    breach_direction,
    flagged,
    is_valid_measurement,
    timed,
)
from plantlake.operators.running import with_row_number
from plantlake.operators.timelines import Timelines
from plantlake.operators.trailing import with_trailing_moments
from plantlake.plant import open_plant
from plantlake.session import materialize

HOUR = timedelta(hours=1)


def anomaly_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of anomaly flags against threshold breaches for each sensor."""
    plant = open_plant(spark, data_dir)
    readings = plant.clean("sensor_readings").filter(present("value"))
    is_breach = breach_direction().isNotNull()
    counts = (
        lookup(
            readings, get_sensor_limits(plant.raw("sensors")), "sensor_id", how="inner"
        )
        .groupBy("sensor_id")
        .agg(
            F.count_if(flagged() & is_breach).alias("flagged_outside"),
            F.count_if(flagged() & ~is_breach).alias("flagged_inside"),
            F.count_if(~flagged() & is_breach).alias("unflagged_outside"),
            F.count_if(~flagged() & ~is_breach).alias("unflagged_inside"),
        )
    )
    total_flagged = F.col("flagged_inside") + F.col("flagged_outside")
    return counts.withColumn(
        "false_positive_share", safe_divide("flagged_inside", total_flagged)
    )


def find_episodes(
    readings: DataFrame, timelines: Timelines, min_readings: int = 3
) -> DataFrame:
    """Find runs of consecutive flagged readings per sensor and number them chronologically.

    Uses gaps-and-islands grouping: flagged readings belong to the same run if and only if the same
    number of unflagged readings precedes them.
    """
    flags = readings.select(
        "sensor_id",
        "reading_time",
        "reading_id",
        flagged().alias("flagged"),
        F.when(flagged(), F.col("value")).alias("value"),
    )
    order_by = ["reading_time", "reading_id", "flagged"]
    is_flagged = F.col("flagged")
    episodes = (
        timelines.running_sum(
            flags, order_by, "run", (~is_flagged).cast("int"), keep=is_flagged
        )
        .groupBy("sensor_id", "run")
        .agg(
            F.min("reading_time").alias("started_at"),
            F.max("reading_time").alias("ended_at"),
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("readings") >= min_readings)
    )
    numbered = with_row_number(episodes, ["sensor_id"], ["run"], "episode_no")
    return numbered.select(
        "sensor_id", "episode_no", *episodes.drop("sensor_id", "run").columns
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, min_readings: int = 3
) -> DataFrame:
    """Find sustained anomalies: runs of at least ``min_readings`` flagged readings per sensor."""
    plant = open_plant(spark, data_dir)
    readings = timed(plant.clean("sensor_readings").filter(present("sensor_id")))
    flags = readings.select(
        "sensor_id", "reading_time", "reading_id", "is_anomaly", "value"
    )
    flags = materialize(flags, "flags")
    return find_episodes(flags, Timelines(flags, "sensor_id"), min_readings)


def rolling_outlier_readings(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = 24 * HOUR,
    sigmas: float = 3.0,
    min_baseline: int = 10,
) -> DataFrame:
    """Detect outliers by z-score over each sensor's trailing window, regardless of anomaly flag."""
    plant = open_plant(spark, data_dir)
    readings = timed(
        plant.clean("sensor_readings").filter(present("sensor_id", "value"))
    )
    values = readings.select("reading_id", "sensor_id", "reading_time", "value")
    values = materialize(values, "values")
    timelines = Timelines(values, "sensor_id")
    baselines = with_trailing_moments(
        values, timelines, "reading_time", "value", lookback
    )
    stddev = F.col("baseline_deviation")
    has_valid_baseline = (F.col("baseline_count") >= min_baseline) & (stddev > 1e-6)
    z_score = F.when(
        has_valid_baseline, (F.col("value") - F.col("baseline_mean")) / stddev
    )
    scored = baselines.withColumn("z_score", z_score).drop("baseline_deviation")
    return scored.filter(F.abs("z_score") > sigmas + 1e-9)


def sensor_silence_gaps(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = 48 * HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each sensor's readings.

    Ongoing gaps are measured up to the latest reading from any sensor. A qualifying gap cannot fit
    inside a time bucket of width ``gap_threshold``, so only each sensor's first and last timestamps
    per bucket are compared.
    """
    readings = open_plant(spark, data_dir).raw("sensor_readings")
    readings = timed(readings.filter(present("reading_id", "sensor_id")))
    time_bucket = time_bucket_start(F.unix_micros("reading_time"), gap_threshold).alias(
        "slice"
    )
    buckets = readings.groupBy("sensor_id", time_bucket).agg(
        F.min("reading_time").alias("first_heard"),
        F.max("reading_time").alias("silent_from"),
    )
    buckets = materialize(buckets, "heard")
    max_time = buckets.agg(F.max("silent_from")).scalar()
    resumed_at = F.lead("first_heard").over(
        Window.partitionBy("sensor_id").orderBy("slice")
    )
    return (
        buckets.select("sensor_id", "silent_from", resumed_at.alias("resumed_at"))
        .withColumn(
            "gap_hours",
            elapsed("silent_from", F.coalesce("resumed_at", max_time), HOUR),
        )
        .filter(F.col("gap_hours") > gap_threshold / HOUR)
    )


def approx_sensor_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate each sensor's p1, p50 and p99, with relative rank error at most 1 / ``accuracy``."""
    readings = open_plant(spark, data_dir).clean("sensor_readings")
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    sensor_stats = (
        readings.filter(present("sensor_id", "value"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return sensor_stats.select("sensor_id", "value_count", *estimates)


def approx_reporting_sensors(
    spark: SparkSession, data_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct reporting sensors per day and over the trailing 7 days, along with distinct
    anomalous sensors over the same 7 days.

    Builds daily HyperLogLog sketches (0.8% standard error at 14 bits) and unions them per window.
    """
    readings = open_plant(spark, data_dir).raw("sensor_readings")
    sketches = (
        timed(readings.filter(present("reading_id", "sensor_id")))
        .groupBy(utc_day("reading_time").alias("day"))
        .agg(
            F.hll_sketch_agg("sensor_id", sketch_bits).alias("all"),
            F.hll_sketch_agg(F.when(flagged(), F.col("sensor_id")), sketch_bits).alias(
                "anomalous"
            ),
        )
    )
    is_same_day = F.col("day") == F.col("reading_date")
    return (
        sketches.withColumn(
            "reading_date", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("reading_date")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("all"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("all")).alias("sensors_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("anomalous")).alias(
                "anomalous_sensors_7d"
            ),
        )
        .filter(present("sensors_day"))
    )


def sensor_baseline_limits(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute each sensor's normal range by iterative sigma clipping until no outliers remain."""
    readings = open_plant(spark, data_dir).clean("sensor_readings")
    readings = readings.filter(present("sensor_id", "value"))
    clipped = sigma_clip(readings, "sensor_id", "value", sigmas)
    margin = sigmas * F.col("deviation")
    return clipped.select(
        "sensor_id",
        "value_count",
        "kept_count",
        F.col("passes").alias("rounds"),
        "centre",
        (F.col("centre") - margin).alias("lower_limit"),
        (F.col("centre") + margin).alias("upper_limit"),
    )


def sensor_drift_trends(
    spark: SparkSession, data_dir: str, min_days: int = 7, horizon_days: int = 365
) -> DataFrame:
    """Estimate each sensor's baseline drift rate and the days until it reaches a limit.

    The trend is a least-squares fit to the daily means of unflagged measurements. ``days_to_limit``
    counts from the sensor's last day of data and is null beyond ``horizon_days``. Low values
    identify sensors to recalibrate before they raise alarms. Sensors with fewer than ``min_days``
    days of data are returned with a null trend.
    """
    plant = open_plant(spark, data_dir)
    is_normal = present("sensor_id") & is_valid_measurement() & ~flagged()
    epoch_day = F.unix_date("day")
    slope = F.when(F.count("*") >= min_days, F.regr_slope("level", epoch_day))
    trends = (
        timed(plant.clean("sensor_readings").filter(is_normal))
        .groupBy("sensor_id", utc_day("reading_time").alias("day"))
        .agg(F.avg("value").alias("level"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max("day").alias("last_day"),
            (F.avg("level") + slope * (F.max(epoch_day) - F.avg(epoch_day))).alias(
                "last_level"
            ),
            slope.alias("drift_per_day"),
        )
    )
    level = F.col("last_level")
    drift = F.col("drift_per_day")
    lower = F.col("lower_limit")
    upper = F.col("upper_limit")
    forecast = level + drift * horizon_days
    days_to_limit = (
        F.when((level > upper) | (level < lower), 0.0)
        .when(forecast > upper, (upper - level) / drift)
        .when(forecast < lower, (lower - level) / drift)
    )
    trends_with_limits = lookup(
        trends, get_sensor_limits(plant.raw("sensors")), "sensor_id"
    )
    return trends_with_limits.select(
        *trends.columns, days_to_limit.alias("days_to_limit")
    )
