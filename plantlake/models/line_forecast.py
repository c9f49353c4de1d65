"""Forecast daily output per production line for the coming weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present, safe_divide
from plantlake.functions.times import CALENDAR, Period
from plantlake.operators.joins import union_by_name
from plantlake.plant import open_plant
from plantlake.session import materialize

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.92

# Weight of the network-wide weekly seasonality prior, in weeks of a line's own history.
PRIOR_WEEKS = 6.0


def weekday_forecasts(daily_output: DataFrame, first_day: date) -> DataFrame:
    """Return the expected ``forecast_units`` per ``line_id`` and ``weekday`` (0 is Monday).

    The forecast is the line's exponentially weighted mean for that weekday, shrunk towards its
    level times the seasonal index across all lines. Only days before ``first_day`` are used. Idle
    days since a line's first production day count as zero; their weights form a geometric series,
    so no gap-filling rows are needed.
    """
    history = daily_output.filter(F.col("day") < first_day)
    is_valid_day = CALENDAR.covers("day")
    weeks_back = F.floor((F.datediff(F.lit(first_day), "day") - 1) / 7)
    weighted_units = F.when(
        is_valid_day, F.col("units") * F.pow(WEEKLY_DECAY, weeks_back)
    )
    observed = history.select(
        "line_id",
        F.weekday("day").alias("weekday"),
        weighted_units.alias("units"),
        F.when(is_valid_day, F.col("day")).alias("day"),
    )
    all_weekdays = history.select("line_id").distinct()
    all_weekdays = all_weekdays.withColumn("weekday", F.explode(F.lit(list(range(7)))))

    line_window = Window.partitionBy("line_id")
    age_days = or_zero(F.datediff(F.lit(first_day), F.min("began").over(line_window)))
    days_since_weekday = (
        F.pmod(F.lit(first_day.weekday() - 1) - F.col("weekday"), F.lit(7)) + 1
    )
    occurrences = F.floor((age_days - days_since_weekday) / 7) + 1
    weekday_stats = (
        union_by_name(observed, all_weekdays)
        .groupBy("line_id", "weekday")
        .agg(or_zero(F.sum("units")).alias("units"), F.min("day").alias("began"))
        .withColumn(
            "weight", (1 - F.pow(WEEKLY_DECAY, occurrences)) / (1 - WEEKLY_DECAY)
        )
        .withColumn(
            "level",
            or_zero(
                safe_divide(
                    F.sum("units").over(line_window), F.sum("weight").over(line_window)
                )
            ),
        )
    )
    seasonality = weekday_stats.groupBy("weekday").agg(
        safe_divide(F.sum("units"), F.sum(F.col("weight") * F.col("level"))).alias(
            "rhythm"
        )
    )
    prior = F.col("level") * F.coalesce("rhythm", F.lit(1.0))
    smoothed_mean = (F.col("units") + PRIOR_WEEKS * prior) / (
        F.col("weight") + PRIOR_WEEKS
    )
    # Broadcast the seasonality table, which has only seven rows.
    return weekday_stats.join(F.broadcast(seasonality), "weekday").select(
        "line_id",
        "weekday",
        F.greatest(smoothed_mean, F.lit(0.0)).alias("forecast_units"),
    )


def forecast_line_output(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period.starting(date(2025, 3, 18), days=14),
) -> DataFrame:
    """Return forecast and actual units for each line and day in ``period``."""
    daily_output = (
        open_plant(spark, data_dir)
        .clean("production_output")
        .filter(present("line_id", "production_date"))
        .groupBy("line_id", F.col("production_date").alias("day"))
        .agg(F.sum("units_produced").alias("units"))
    )
    daily_output = materialize(daily_output, "line-days")
    matching_days = F.filter(
        F.lit(period.days), lambda day: F.weekday(day) == F.col("weekday")
    )
    forecasts = weekday_forecasts(daily_output, period.first_day)
    forecasts = forecasts.withColumn("day", F.explode(matching_days))
    return forecasts.join(daily_output, ["line_id", "day"], "left").select(
        "line_id",
        F.col("day").alias("forecast_date"),
        or_zero("units").alias("actual_units"),
        "forecast_units",
    )
