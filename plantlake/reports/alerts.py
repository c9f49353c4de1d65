"""Alert reports: SLAs, backlog, sensor context and incident grouping."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import normalize_text, present, safe_divide, sums
from plantlake.functions.times import CALENDAR, Period, elapsed, key_to_date
from plantlake.operators.components import connected_components
from plantlake.operators.dimensions import requires_ack
from plantlake.operators.joins import join_null_safe, lookup, union_by_name
from plantlake.operators.masters import get_machine_lines
from plantlake.operators.readings import timed
from plantlake.operators.running import running_sum
from plantlake.operators.sessions import sessionize
from plantlake.operators.timelines import Timelines
from plantlake.plant import open_plant
from plantlake.schemas import ALERT_TARGETS
from plantlake.session import materialize
from plantlake.sources.delivery import Delivery


def alert_sla_by_type(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return a year's alert count and mean resolution time per type and severity, slowest first."""
    plant = open_plant(spark, data_dir)
    alerts = plant.fact(
        "fact_alerts",
        "alert_type_sk",
        "resolution_time_min",
        period=Period.of_year(year),
    )
    type_stats = alerts.groupBy("alert_type_sk").agg(
        F.count("*").alias("alert_count"),
        F.avg("resolution_time_min").alias("mean_resolution_min"),
    )
    return (
        type_stats.join(plant.dimension("dim_alert_type"), "alert_type_sk")
        .select(
            "alert_type_name", "severity_level", "alert_count", "mean_resolution_min"
        )
        .orderBy(F.desc_nulls_last("mean_resolution_min"))
    )


def unacknowledged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and oldest date of unacknowledged alerts per line and severity."""
    is_unacknowledged = ~F.col("acknowledged_flag")
    group_keys = ["line_sk", "severity_level"]
    aggregates = {
        "alert_count": F.count("*"),
        "unacknowledged": F.count_if(is_unacknowledged),
        "oldest_date_sk": F.min(F.when(is_unacknowledged, F.col("date_sk"))),
    }
    partials = open_plant(spark, data_dir).subtotals(
        "fact_alerts", group_keys, aggregates
    )
    return partials.groupBy(
        *group_keys, requires_ack("severity_level").alias("requires_ack")
    ).agg(
        *sums("alert_count", "unacknowledged"),
        (F.sum("unacknowledged") / F.sum("alert_count")).alias("unacknowledged_share"),
        F.min("oldest_date_sk").alias("oldest_date_sk"),
    )


def alert_target_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of alerts acknowledged and resolved on time, per month, line and severity.

    Unlike mean time to resolution, this counts an open alert as a missed target. Severities are
    matched ignoring case and surrounding whitespace. The strictest ``alert_targets`` values for a
    severity apply; without a target, its alerts are counted and its other metrics are null.
    """
    plant = open_plant(spark, data_dir)
    targets = Delivery(spark, data_dir).planning(ALERT_TARGETS)
    targets = targets.groupBy(normalize_text("severity").alias("severity")).agg(
        F.min("ack_target_min").alias("to_acknowledge"),
        F.min("resolve_target_min").alias("to_resolve"),
    )
    alerts = plant.clean("alerts").filter(CALENDAR.covers("triggered_at"))
    alerts = lookup(
        alerts.withColumn("severity", normalize_text("severity")), targets, "severity"
    )

    def count_within_target(time_col: str, target_col: str) -> Column:
        minutes = elapsed("triggered_at", time_col, timedelta(minutes=1))
        return F.when(
            F.count(target_col) > 0, F.count_if(minutes.between(0, F.col(target_col)))
        )

    return (
        lookup(alerts, get_machine_lines(plant.raw("machines")), "machine_id")
        .groupBy(
            F.trunc("triggered_at", "month").alias("month_start"), "line_id", "severity"
        )
        .agg(
            F.count("*").alias("alert_count"),
            count_within_target("acknowledged_at", "to_acknowledge").alias(
                "acknowledged_in_time"
            ),
            count_within_target("resolved_at", "to_resolve").alias("resolved_in_time"),
        )
        .withColumn(
            "acknowledged_share", safe_divide("acknowledged_in_time", "alert_count")
        )
        .withColumn("resolved_share", safe_divide("resolved_in_time", "alert_count"))
    )


def alert_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact nearest-rank percentiles of resolution minutes per month and severity."""
    alerts = open_plant(spark, data_dir).fact(
        "fact_alerts", "date_sk", "severity_level", "resolution_time_min"
    )
    minutes = F.col("resolution_time_min")
    keys = ["month_start", "severity_level"]
    histogram = (
        alerts.filter(present("date_sk") & (minutes >= 0))
        .groupBy(
            F.trunc(key_to_date(), "month").alias("month_start"),
            "severity_level",
            minutes,
        )
        .count()
    )
    histogram = materialize(histogram, "histogram")
    totals = histogram.groupBy(keys).agg(F.sum("count").alias("resolved_alerts"))
    ranks = running_sum(
        histogram, keys, ["resolution_time_min"], "last_rank", F.col("count")
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("last_rank") * 100 >= F.col("resolved_alerts") * percent
        )
        return F.min(F.when(reaches_percentile, minutes)).alias(f"p{percent}_min")

    return (
        join_null_safe(ranks, totals, keys, "left")
        .groupBy(*keys, "resolved_alerts")
        .agg(*map(percentile, (50, 90, 99)), F.max(minutes).alias("max_min"))
    )


def open_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts opened and closed, and the end-of-day and peak backlog, per severity and day."""
    alerts = open_plant(spark, data_dir).clean("alerts")
    has_valid_times = F.isnull("resolved_at") | (
        F.col("resolved_at") >= F.col("triggered_at")
    )
    backlog_changes = (
        alerts.filter(CALENDAR.covers("triggered_at") & has_valid_times)
        .select(
            "severity",
            F.posexplode(F.array("triggered_at", "resolved_at")).alias("end", "at"),
        )
        .filter(present("at"))
        .groupBy("severity", "at")
        .agg(F.sum(1 - F.col("end")).alias("opened"), F.sum("end").alias("closed"))
    )
    net_change = F.col("opened") - F.col("closed")
    daily_df = (
        running_sum(backlog_changes, ["severity"], ["at"], "open", net_change)
        .groupBy("severity", F.to_date("at").alias("alert_date"))
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max_by("open", "at").alias("open_at_end"),
            F.max("open").alias("peak_open"),
            F.min("at").alias("first_change"),
        )
    )
    # The previous day's backlog counts toward the peak unless it changes exactly at midnight.
    has_carryover = F.col("first_change") > F.col("alert_date").cast("timestamp")
    carryover = F.when(has_carryover, F.col("open_at_end") - net_change)
    return daily_df.withColumn("peak_open", F.greatest("peak_open", carryover)).drop(
        "first_change"
    )


def alert_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each alert to its sensor's latest reading, and add the age of that reading."""
    plant = open_plant(spark, data_dir)
    alert_keys = ("alert_id", "sensor_id", "triggered_at")
    alerts = (
        plant.raw("alerts").filter(present(*alert_keys)).select(*alert_keys).distinct()
    )
    readings = plant.raw("sensor_readings").filter(
        present("reading_id", "sensor_id", "value")
    )
    readings = (
        timed(readings)
        .select("sensor_id", "reading_time", "reading_id", "value")
        .distinct()
    )
    timelines = Timelines(
        union_by_name(plant.raw("sensor_readings"), plant.raw("alerts")), "sensor_id"
    )
    age = elapsed("reading_time", "triggered_at", timedelta(seconds=1))
    return timelines.as_of_join(
        alerts, readings, "triggered_at", "reading_time"
    ).select(
        *alert_keys, "reading_id", "reading_time", "value", age.alias("age_seconds")
    )


def group_incidents(
    alerts: DataFrame, machines: DataFrame, gap: timedelta
) -> DataFrame:
    """Assign each alert_id to an incident and attach the incident's summary metrics.

    Alerts at most ``gap`` apart are linked if they share a machine, or a line and an alert type.
    To avoid a pairwise self-join, alerts are sessionized per machine and per line and type, and each
    session is identified by its minimum alert_id. Incidents are the connected components of
    sessions that share an alert.
    """
    alert_keys = ["alert_id", "machine_id", "triggered_at"]
    session_keys = ["on_line", "place", "kind"]
    stack_expr = """stack(2,
        false, machine_id, '',
        true, line_id, alert_type) AS (on_line, place, kind)"""
    alerts = (
        alerts.filter(present(*alert_keys)).select(*alert_keys, "alert_type").distinct()
    )
    stacked = (
        lookup(alerts, get_machine_lines(machines), "machine_id")
        .selectExpr(*alert_keys, stack_expr)
        .filter(present(*session_keys))
    )
    sessionized = sessionize(
        stacked, session_keys, "triggered_at", "triggered_at", gap, least="alert_id"
    )
    sessionized = materialize(
        sessionized.select(*alert_keys, F.col("session_least").alias("node")), "chains"
    )

    first_sessions = sessionized.groupBy("alert_id").agg(
        F.min("node").alias("first_node")
    )
    edges = lookup(sessionized, first_sessions, "alert_id")
    labelled = lookup(
        sessionized, connected_components(edges, "node", "first_node"), "node"
    )
    labelled = labelled.withColumn("incident_id", F.coalesce("component", "node"))
    incidents = labelled.groupBy("incident_id").agg(
        F.count_distinct("alert_id").alias("incident_alerts"),
        F.count_distinct("machine_id").alias("incident_machines"),
        F.min("triggered_at").alias("started_at"),
    )
    assignments = labelled.select("alert_id", "incident_id").distinct()
    return lookup(assignments, incidents, "incident_id").select(
        "alert_id", *incidents.columns
    )


def alert_incident_groups(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group alerts that cascade across a line's machines into incidents."""
    plant = open_plant(spark, data_dir)
    return group_incidents(plant.raw("alerts"), plant.raw("machines"), gap)
