"""Streaming tables of anomaly bursts and of alerts confirmed by preceding anomalies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import present, sums
from plantlake.functions.times import to_micros, time_bucket_start
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.readings import timed
from plantlake.operators.sessions import sessionize
from plantlake.operators.trailing import count_trailing_events
from plantlake.schemas import RAW_TABLES
from plantlake.session import new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.partitioned import PartitionedTable
from plantlake.streaming.ledger import DeduplicatingLedger, partition_week
from plantlake.streaming.readings import (
    READINGS,
    open_sparse_readings_ledger,
    reading_stream,
)
from plantlake.streaming.runner import Pace, run_stream

_WEEK = timedelta(weeks=1)
_BURST_SCHEMA = (
    "machine_id bigint, started_at timestamp, ended_at timestamp, anomalies bigint"
)
_ALERT_SCHEMA = "alert_id bigint, machine_id bigint, triggered_at timestamp"
_ALERT_COLUMNS = ("alert_id", "machine_id", "triggered_at")
_EVIDENCE_SCHEMA = (
    "anomalies bigint, first_anomaly_at timestamp, last_anomaly_at timestamp"
)


def _anomaly_stream(delivery: Delivery, pace: Pace) -> DataFrame:
    return reading_stream(delivery, pace).filter(
        F.col("is_anomaly") & present("machine_id")
    )


def _open_weekly_table(spark: SparkSession, path: str, ddl: str) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{ddl}, week date", "week")


def _weeks_between(df: DataFrame, start: Column, end: Column) -> set[date]:
    """Return the Monday of each week that overlaps any row's interval, clamped to the calendar."""
    weeks = F.sequence(
        partition_week(start), partition_week(end), F.expr("INTERVAL 7 DAYS")
    )
    return {week for (week,) in df.select(F.explode(weeks)).distinct().collect()}


def _net_anomaly_counts(parts: DataFrame) -> DataFrame:
    grouped = parts.groupBy("machine_id", "sensor_id", "started_at", "ended_at", "week")
    return grouped.agg(*sums("anomalies")).filter(F.col("anomalies") != 0)


class BurstStore:
    """Each machine's anomaly bursts, stored per sensor and partitioned by the week they end in.

    New anomalies are merged as intervals with the stored bursts within ``gap`` of them, so a
    burst's earlier readings are never reread. Only deltas are appended: when a burst grows, its old
    rows are retracted with a negative count. Storing rows per sensor keeps the distinct sensor
    count exact when bursts merge, without needing an array of sensors in any row.
    """

    def __init__(self, spark: SparkSession, state_dir: str, gap: timedelta) -> None:
        self.gap = gap
        self.seen = open_sparse_readings_ledger(spark, f"{state_dir}/seen_anomalies")
        self.table = _open_weekly_table(
            spark, f"{state_dir}/bursts", f"{_BURST_SCHEMA}, sensor_id bigint"
        )

    def read(self) -> DataFrame:
        bursts = self.table.read_combined(_net_anomaly_counts).groupBy(
            "machine_id", "started_at", "ended_at"
        )
        return bursts.agg(
            *sums("anomalies"), F.count("sensor_id").alias("sensor_count")
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.note == batch_id:
            return
        new_df = timed(self.seen.admit(batch_df, batch_id))
        event_time = F.col("reading_time")
        time_bounds = new_df.groupBy("machine_id").agg(
            (F.min(event_time) - self.gap).alias("earliest"),
            (F.max(event_time) + self.gap).alias("latest"),
        )
        stored_bursts = self.table.read(self._weeks_affected(new_df))
        stored_bursts = lookup(stored_bursts, time_bounds, "machine_id", how="inner")
        affected_bursts = _net_anomaly_counts(
            stored_bursts.filter("ended_at >= earliest AND started_at <= latest")
        )
        new_intervals = new_df.withColumns(
            {"started_at": event_time, "ended_at": event_time, "anomalies": F.lit(1)}
        )
        retractions = affected_bursts.withColumn("anomalies", -F.col("anomalies"))
        changes = union_by_name(
            self._unite(union_by_name(affected_bursts, new_intervals)), retractions
        )
        self.table.free_retired()
        self.table.append(changes, _net_anomaly_counts, batch_id)

    def _weeks_affected(self, new_df: DataFrame) -> set[str]:
        """Return the weeks within ``gap`` of new anomalies.

        Also includes later weeks that hold a burst starting in or before one of those weeks.
        """
        event_time = F.col("reading_time")
        affected_weeks = _weeks_between(
            new_df, event_time - self.gap, event_time + self.gap
        )
        if affected_weeks and (
            later_weeks := {
                w for w in self.table.partitions if w > str(min(affected_weeks))
            }
        ):
            week_ranges = (
                self.table.read(later_weeks)
                .groupBy("week")
                .agg(F.min(partition_week("started_at")))
            )
            overlapping_weeks = (
                end_week
                for end_week, start_week in week_ranges.collect()
                if any(start_week <= week <= end_week for week in affected_weeks)
            )
            affected_weeks = affected_weeks.union(overlapping_weeks)
        return set(map(str, affected_weeks))

    def _unite(self, parts: DataFrame) -> DataFrame:
        return (
            sessionize(parts, ["machine_id"], "started_at", "ended_at", self.gap)
            .groupBy(
                "machine_id",
                "sensor_id",
                F.col("session_start").alias("started_at"),
                F.col("session_end").alias("ended_at"),
            )
            .agg(F.sum("anomalies").alias("anomalies"))
            .withColumn("week", partition_week("ended_at"))
        )


def stream_anomaly_bursts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
    gap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sessionize each machine's anomalies into bursts, so that each incident is reported once.

    Inactivity longer than ``gap`` ends a burst. Late readings can extend or merge stored bursts.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-bursts")
    burst_store = BurstStore(spark, state_dir, gap)
    run_stream(_anomaly_stream(delivery, pace), burst_store.take_batch, state_dir, pace)
    return burst_store.read()


def _keep_most_complete_match(matches: DataFrame) -> DataFrame:
    """Keep one match per alert. Evidence only grows, so the latest supersedes all earlier ones."""
    return matches.groupBy(*_ALERT_COLUMNS, "week").agg(
        F.max("anomalies").alias("anomalies"),
        F.min("first_anomaly_at").alias("first_anomaly_at"),
        F.max("last_anomaly_at").alias("last_anomaly_at"),
    )


class ConfirmedAlertStore:
    """Alerts preceded by anomalies on the same machine, partitioned by the week of the alert.

    Both sides of the join are stored by week. When a row arrives on either side, only alerts on the
    same machine and close in time are rematched and appended.
    """

    def __init__(self, spark: SparkSession, state_dir: str, lead: timedelta) -> None:
        self.lead = lead
        self.anomalies = open_sparse_readings_ledger(
            spark, f"{state_dir}/seen_anomalies"
        )
        self.alerts = DeduplicatingLedger(
            spark,
            f"{state_dir}/seen_alerts",
            f"{_ALERT_SCHEMA}, week date",
            "alert_id",
            partition_week("triggered_at"),
            "week",
        )
        self.table = _open_weekly_table(
            spark,
            f"{state_dir}/confirmed_alerts",
            f"{_ALERT_SCHEMA}, {_EVIDENCE_SCHEMA}",
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.note == batch_id:
            return
        alerts = batch_df.filter(present("alert_id")).select(*_ALERT_COLUMNS)
        anomalies = batch_df.filter(present("reading_id")).select(READINGS.columns)
        new_df = union_by_name(
            self.alerts.admit(alerts, batch_id),
            timed(self.anomalies.admit(anomalies, batch_id), period=None),
        )
        max_alert_time = F.coalesce("triggered_at", F.col("reading_time") + self.lead)
        alert_weeks = _weeks_between(new_df, F.col("week"), max_alert_time)
        lookback_offsets = range(self.lead // _WEEK + 2)
        anomaly_weeks = {
            str(week - offset * _WEEK)
            for week in alert_weeks
            for offset in lookback_offsets
        }
        stored_alerts = self.alerts.table.read(set(map(str, alert_weeks))).drop(
            "batch_id"
        )
        stored_anomalies = timed(self.anomalies.table.read(anomaly_weeks), period=None)
        matches = count_trailing_events(
            self._near(stored_alerts, "triggered_at", new_df, steps=[0, 1]),
            self._near(stored_anomalies, "reading_time", new_df, steps=[-1, 0, 1]),
            "machine_id",
            "triggered_at",
            "reading_time",
            self.lead,
        )
        confirmed_alerts = matches.filter(F.col("events") > 0).withColumnsRenamed(
            {
                "events": "anomalies",
                "first_event_at": "first_anomaly_at",
                "last_event_at": "last_anomaly_at",
            }
        )
        self.table.free_retired()
        self.table.append(confirmed_alerts, _keep_most_complete_match, batch_id)

    def _near(
        self, df: DataFrame, time_column: str, new_df: DataFrame, steps: list[int]
    ) -> DataFrame:
        """Filter ``df`` to the time buckets around new rows of the same machine.

        Buckets are ``lead`` wide, and ``steps`` lists the offsets from each new row's bucket.
        """
        bucket_start = time_bucket_start(
            F.unix_micros(F.coalesce("triggered_at", "reading_time")), self.lead
        )
        buckets = F.explode(
            F.array(*(bucket_start + step * to_micros(self.lead) for step in steps))
        )
        affected_buckets = new_df.select(
            "machine_id", buckets.alias("slice")
        ).distinct()
        bucketed_df = df.withColumn(
            "slice", time_bucket_start(F.unix_micros(time_column), self.lead)
        )
        return lookup(
            bucketed_df, affected_buckets, "machine_id", "slice", how="left_semi"
        ).drop("slice")


def stream_confirmed_alerts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
    lead: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Confirm alerts that have anomalies on the same machine in the preceding ``lead`` window.

    Alerts and anomalies may arrive in either order, with any delay between them.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-alerts")
    alerts = delivery.stream(RAW_TABLES["alerts"], pace.files_per_batch)
    alerts = alerts.filter(present(*_ALERT_COLUMNS)).select(*_ALERT_COLUMNS)
    alert_store = ConfirmedAlertStore(spark, state_dir, lead)
    combined_stream = union_by_name(alerts, _anomaly_stream(delivery, pace))
    run_stream(combined_stream, alert_store.take_batch, state_dir, pace)
    return alert_store.table.read_combined(_keep_most_complete_match).drop("week")
