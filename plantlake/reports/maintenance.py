"""Maintenance cost, maintenance effectiveness and machine reliability reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import (
    or_zero,
    normalize_text,
    present,
    safe_divide,
    weighted_mean,
)
from plantlake.functions.times import CALENDAR, Period, utc_day
from plantlake.operators.breakdowns import days_before_breakdowns, is_breakdown_repair
from plantlake.operators.cleaning import PLACEHOLDERS
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.masters import aggregate_by_key
from plantlake.operators.readings import timed
from plantlake.plant import open_plant
from plantlake.schemas import LEEWAY_DAYS
from plantlake.sources.current import CurrentTables
from plantlake.sources.delivery import Delivery


def maintenance_cost_by_machine(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Sum a year's events, cost and downtime by machine name and maintenance type, costliest first."""
    plant = open_plant(spark, data_dir)
    columns = ("machine_sk", "maintenance_type_sk", "cost_amount", "downtime_hours")
    events = plant.fact("fact_maintenance", *columns, period=Period.of_year(year))
    events = events.withColumnRenamed("maintenance_type_sk", "maint_type_sk")
    events = lookup(events, plant.dimension("dim_machine"), "machine_sk", how="inner")
    return (
        lookup(
            events,
            plant.dimension("dim_maintenance_type"),
            "maint_type_sk",
            how="inner",
        )
        .groupBy("machine_name", "maint_type_name")
        .agg(
            F.count("*").alias("events"),
            F.sum("cost_amount").alias("total_cost"),
            F.sum("downtime_hours").alias("total_downtime"),
        )
        .orderBy(F.desc_nulls_last("total_cost"))
    )


def maintenance_cost_per_hour(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Divide each machine's maintenance cost for a year by its lifetime operating hours."""
    plant = open_plant(spark, data_dir)
    costs = (
        plant.clean("maintenance_logs")
        .filter(Period.of_year(year).covers("performed_date"))
        .groupBy("machine_id")
        .agg(F.count("*").alias("events"), F.sum("cost").alias("total_cost"))
    )
    hours = aggregate_by_key(
        plant.raw("machines"), "machine_id", operating_hours=F.max("operating_hours")
    )
    machines = costs.join(hours, "machine_id")
    return machines.withColumn(
        "cost_per_hour", safe_divide("total_cost", "operating_hours")
    )


def _days_since_previous(*keys: str) -> Column:
    """Return the days since the previous ``performed_date`` for the same key.

    Expects one row per key and date, which keeps the window partitions small.
    """
    window = Window.partitionBy(*keys).orderBy("performed_date")
    return F.datediff("performed_date", F.lag("performed_date").over(window))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days between failures (MTBF) and mean hours to repair (MTTR) for every machine."""
    plant = open_plant(spark, data_dir)
    failure_days = (
        plant.clean("maintenance_logs")
        .filter(
            is_breakdown_repair()
            & present("machine_id")
            & CALENDAR.covers("performed_date")
        )
        .groupBy("machine_id", "performed_date")
        .agg(
            F.count("*").alias("repairs"),
            F.sum("downtime_hours").alias("hours"),
            F.count("downtime_hours").alias("timed"),
        )
        .withColumn("gap", _days_since_previous("machine_id"))
    )
    failure_stats = failure_days.groupBy("machine_id").agg(
        F.sum("repairs").alias("repairs"),
        F.count("*").alias("failure_days"),
        F.max("performed_date").alias("last_failure"),
        F.avg("gap").alias("mean_days_between"),
        F.min("gap").alias("shortest_gap_days"),
        safe_divide(F.sum("hours"), F.sum("timed")).alias("mean_repair_hours"),
    )
    machines = (
        plant.raw("machines")
        .filter(present("machine_id"))
        .select("machine_id")
        .distinct()
    )
    return machines.join(failure_stats, "machine_id", "left").fillna(
        0, ["repairs", "failure_days"]
    )


def maintenance_effectiveness(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare a machine's anomaly rate in the ``days`` before and after each maintenance visit."""
    plant = open_plant(spark, data_dir)
    keys = ("machine_id", "performed_date")
    visits = plant.raw("maintenance_logs").filter(present("log_id", *keys))
    readings = plant.clean("sensor_readings").filter(present("machine_id"))
    readings = timed(readings, period=None).select(
        "machine_id",
        utc_day("reading_time").alias("performed_date"),
        "reading_id",
        "is_anomaly",
    )
    # Union in the visit dates so that each gets a window frame, even on days without readings.
    daily_counts = (
        union_by_name(readings, visits.select(*keys))
        .groupBy(*keys)
        .agg(
            F.count("reading_id").alias("readings"),
            F.count_if("is_anomaly").alias("anomalies"),
        )
    )
    window = Window.partitionBy("machine_id").orderBy(F.unix_date("performed_date"))
    frames = {
        "before": window.rangeBetween(-days, -1),
        "after": window.rangeBetween(1, days),
    }
    window_counts = daily_counts.select(
        *keys,
        *(
            or_zero(F.sum(name).over(frame)).alias(f"{name}_{suffix}")
            for suffix, frame in frames.items()
            for name in ("readings", "anomalies")
        ),
    )

    def anomaly_rate(suffix: str) -> Column:
        return safe_divide(f"anomalies_{suffix}", f"readings_{suffix}")

    visit_stats = lookup(
        visits.select(*keys, "maintenance_type").distinct(), window_counts, *keys
    )
    return visit_stats.withColumn(
        "improved", anomaly_rate("after") < anomaly_rate("before")
    )


def alerts_before_failures(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Measure how often and how soon a machine fails after an alert, by alert type and severity."""
    plant = open_plant(spark, data_dir)
    daily_alerts = (
        plant.clean("alerts")
        .filter(present("machine_id", "triggered_at"))
        .groupBy(
            "alert_type",
            "severity",
            "machine_id",
            F.to_date("triggered_at").alias("day"),
        )
        .count()
    )
    lead_times = days_before_breakdowns(plant.raw("maintenance_logs"), days)
    pre_failure_count = F.sum(F.when(present("lead_days"), F.col("count")).otherwise(0))
    return (
        lookup(daily_alerts, lead_times, "machine_id", "day")
        .groupBy("alert_type", "severity")
        .agg(
            F.sum("count").alias("alert_count"),
            pre_failure_count.alias("followed"),
            (pre_failure_count / F.sum("count")).alias("followed_share"),
            weighted_mean("lead_days", "count").alias("mean_lead_days"),
        )
    )


def spare_part_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute replacement counts and lifetimes by machine type and part, for inventory planning.

    Parts are parsed from each log's comma-separated list, ignoring case and surrounding whitespace.
    A lifetime is the number of days between consecutive replacements of a part on the same machine.
    """
    plant = open_plant(spark, data_dir)
    has_parts = (
        F.col("parts_replaced") != PLACEHOLDERS["maintenance_logs"]["parts_replaced"]
    )
    replacements = (
        plant.clean("maintenance_logs")
        .filter(has_parts & present("machine_id") & CALENDAR.covers("performed_date"))
        .withColumn("part", F.explode(F.split("parts_replaced", ",")))
        .select("machine_id", normalize_text("part").alias("part"), "performed_date")
        .filter(F.col("part") != "")
        .distinct()
        .withColumn("life", _days_since_previous("machine_id", "part"))
    )
    types = aggregate_by_key(
        plant.raw("machines"), "machine_id", machine_type=F.min("machine_type")
    )
    return (
        lookup(replacements, types, "machine_id")
        .groupBy("machine_type", "part")
        .agg(
            F.count("*").alias("replacements"),
            # Only a machine's first replacement has a null lifetime, so this counts machines.
            F.count_if(F.isnull("life")).alias("machines"),
            F.avg("life").alias("mean_life_days"),
            F.min("life").alias("shortest_life_days"),
        )
    )


def match_schedules(schedules: DataFrame, logs: DataFrame, as_of: date) -> DataFrame:
    """Match each schedule to the earliest eligible log for its machine and maintenance type.

    Logs are eligible from ``LEEWAY_DAYS`` before the scheduled date through ``as_of``. Both inputs
    are aggregated by day first, so a window partition holds at most one row per calendar day.
    """
    normalized_type = normalize_text("maintenance_type").alias("maintenance_type")
    keys = ("machine_id", "maintenance_type")
    due = schedules.filter(present(*keys) & CALENDAR.covers("scheduled_date"))
    due = due.select("schedule_id", "machine_id", normalized_type, "scheduled_date")
    due = due.withColumn("day", F.date_sub("scheduled_date", LEEWAY_DAYS))
    in_range = CALENDAR.covers("performed_date") & (F.col("performed_date") <= as_of)
    completed = logs.filter(present(*keys) & in_range).select(
        "machine_id", normalized_type, "performed_date"
    )
    lookahead_window = Window.partitionBy(*keys).orderBy(F.desc("day"))
    next_visits = (
        union_by_name(
            due.select(*keys, "day"),
            completed.withColumn("day", F.col("performed_date")),
        )
        .groupBy(*keys, "day")
        .agg(F.min("performed_date").alias("performed_date"))
        .withColumn("performed_date", F.min("performed_date").over(lookahead_window))
    )
    status = (
        F.when(F.col("days_late") <= LEEWAY_DAYS, "on_time")
        .when(present("performed_date"), "late")
        .when(F.date_add("scheduled_date", LEEWAY_DAYS) < as_of, "overdue")
        .otherwise("open")
    )
    matched = lookup(due, next_visits, *keys, "day").select(
        *due.drop("day").columns, "performed_date"
    )
    matched = matched.withColumn(
        "days_late", F.datediff("performed_date", "scheduled_date")
    )
    return matched.withColumn("status", status)


def maintenance_schedule_adherence(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Classify each scheduled maintenance job as on time, late, overdue or open.

    ``as_of`` defaults to the date of the latest run. Includes logs received only through the API.
    """
    tables = ("maintenance_schedules", "maintenance_logs")
    current = CurrentTables(Delivery(spark, data_dir), tables)
    return match_schedules(
        current.last_delivered("maintenance_schedules"),
        current.updated("maintenance_logs"),
        as_of or current.last_run_day(),
    )
