"""Streaming tables built from sensor readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import present, safe_divide, sums
from plantlake.functions.times import CALENDAR, readable_time
from plantlake.operators.cleaning import with_reading_time
from plantlake.operators.facts import FACTS, DimensionLoader
from plantlake.operators.joins import lookup
from plantlake.operators.masters import get_sensor_limits
from plantlake.operators.readings import breach_direction, timed
from plantlake.plant import DeliveredPlant
from plantlake.schemas import RAW_TABLES
from plantlake.session import new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.keyed import KeyedTable
from plantlake.sources.partitioned import PartitionedTable
from plantlake.streaming.ledger import (
    DeduplicatingLedger,
    partition_day,
    partition_week,
    reading_date,
)
from plantlake.streaming.runner import Pace, cached, run_stream

READINGS = RAW_TABLES["sensor_readings"]

# Raw columns that the fact table would otherwise lose, retained for deduplication.
_SOURCE_COLUMNS = {
    name: f"source_{name}"
    for name in ("sensor_id", "machine_id", "timestamp", "unit", "quality_score")
}
_LIVE_FACT_SCHEMA = """sensor_reading_sk bigint, date_sk int, time_sk int, sensor_sk bigint,
    machine_sk bigint, line_sk bigint, timestamp timestamp, value double, is_anomaly boolean,
    quality_score int, source_sensor_id bigint, source_machine_id bigint, source_timestamp string,
    source_unit string, source_quality_score bigint"""

_SENSOR_HOURS_SCHEMA = """sensor_id bigint, hour_start timestamp, readings bigint, anomalies bigint,
    min_value double, max_value double, value_total double, value_count bigint, day date"""

_SENSOR_STATE_SCHEMA = """sensor_id bigint, reading_id bigint, reading_time timestamp, value double,
    last_anomaly_at timestamp"""


def reading_stream(delivery: Delivery, pace: Pace) -> DataFrame:
    """Return the stream of readings with a non-null reading_id."""
    return delivery.stream(READINGS, pace.files_per_batch).filter(present("reading_id"))


def open_sparse_readings_ledger(
    spark: SparkSession, path: str, *extra_columns: str
) -> DeduplicatingLedger:
    """Open a ledger, partitioned by week, for a small subset of raw readings such as anomalies."""
    ddl = ", ".join([READINGS.ddl, *extra_columns, "week date"])
    week = partition_week(reading_date())
    return DeduplicatingLedger(
        spark, path, ddl, "reading_id", week, "week", identity=READINGS.columns
    )


def stream_fact_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming readings to a date-partitioned fact table and return that table.

    Surrogate keys are resolved against the master data current when each batch is processed.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-fact")
    fact = FACTS["fact_sensor_readings"]
    ledger = DeduplicatingLedger(
        spark,
        f"{state_dir}/fact_sensor_readings",
        _LIVE_FACT_SCHEMA,
        "reading_id",
        partition=CALENDAR.key_for(readable_time("timestamp")),
        partition_by="date_sk",
        stored_as={"reading_id": "sensor_reading_sk", **_SOURCE_COLUMNS},
        dated_by=fact.dated_by,
    )

    def to_fact(load_dimension: DimensionLoader, readings: DataFrame) -> DataFrame:
        source_columns = {alias: F.col(name) for name, alias in _SOURCE_COLUMNS.items()}
        return fact.build(
            readings.withColumns(source_columns),
            load_dimension,
            [*fact.columns, *source_columns],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_dimension = DeliveredPlant(delivery).dimension
        ledger.admit(
            batch_df,
            batch_id,
            partial(to_fact, load_dimension),
            fact.keeps_layout(load_dimension),
        )

    run_stream(reading_stream(delivery, pace), process_batch, state_dir, pace)
    return ledger.table.read().select(*fact.columns)


def _row_hash() -> Column:
    """Hash all columns of a reading, taking into account which of them are null."""
    return F.xxhash64(*READINGS.columns, *map(F.isnull, READINGS.columns))


def _merge_hourly_aggregates(hours: DataFrame) -> DataFrame:
    return hours.groupBy("sensor_id", "hour_start", "day").agg(
        *sums("readings", "anomalies", "value_total", "value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _to_hourly_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to a partial hourly aggregate, to be merged with the stored ones."""
    return timed(readings).selectExpr(
        "sensor_id",
        "date_trunc('hour', reading_time) AS hour_start",
        "1L AS readings",
        "if(is_anomaly, 1L, 0L) AS anomalies",
        "value AS min_value",
        "value AS max_value",
        "value AS value_total",
        "if(value IS NULL, 0L, 1L) AS value_count",
        "day",
    )


def stream_hourly_sensor_stats(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain statistics per sensor and clock hour. Late readings count in their event-time hour.

    Each batch appends partial aggregates, which are merged during compaction and on read. Only the
    ID and a hash of each reading are retained for deduplication.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-hours")
    ledger = DeduplicatingLedger(
        spark,
        f"{state_dir}/seen_readings",
        "reading_id bigint, digest bigint, day date",
        "reading_id",
        partition=partition_day(reading_date()),
        partition_by="day",
        identity=("reading_id", "digest"),
        dated_by="timestamp",
    )
    hourly_table = PartitionedTable(
        spark, f"{state_dir}/sensor_hours", _SENSOR_HOURS_SCHEMA, "day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.table.note == batch_id:
            return
        with cached(
            ledger.unseen(batch_df.withColumn("digest", _row_hash()))
        ) as new_df:
            if hourly_table.note != batch_id:
                hourly_table.free_retired()
                hourly_table.append(
                    _to_hourly_aggregates(new_df), _merge_hourly_aggregates, batch_id
                )
            ledger.record(new_df, batch_id)

    is_valid = present("sensor_id") & CALENDAR.covers_text("timestamp")
    run_stream(
        reading_stream(delivery, pace).filter(is_valid), process_batch, state_dir, pace
    )
    merged_df = hourly_table.read_combined(_merge_hourly_aggregates)
    stats_df = merged_df.withColumn(
        "avg_value", safe_divide("value_total", "value_count")
    )
    return stats_df.drop("value_total", "value_count", "day")


def stream_threshold_alarms(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append one alarm for each reading outside its sensor's limits, and return all alarms."""
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-alarms")
    alarm_columns = ("reading_time timestamp", "side string", "limit_value double")
    ledger = open_sparse_readings_ledger(spark, f"{state_dir}/alarms", *alarm_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        limits = get_sensor_limits(delivery.table("sensors"))
        breaches = (
            lookup(batch_df.distinct(), limits, "sensor_id", how="inner")
            .withColumn("side", breach_direction())
            .filter(present("side"))
            .withColumn(
                "limit_value", F.expr("if(side = 'high', upper_limit, lower_limit)")
            )
        )
        # Only the few readings that breach a limit are deduplicated against earlier batches.
        with cached(breaches) as cached_breaches:
            ledger.admit(cached_breaches, batch_id, with_reading_time)

    run_stream(reading_stream(delivery, pace), process_batch, state_dir, pace)
    return ledger.table.read().select(
        "reading_id",
        "sensor_id",
        "machine_id",
        "reading_time",
        "value",
        "side",
        "limit_value",
    )


def _latest_per_sensor(states: DataFrame) -> DataFrame:
    latest_df = states.groupBy("sensor_id").agg(
        F.max(F.struct("reading_time", "reading_id", "value")).alias("latest"),
        F.max("last_anomaly_at").alias("last_anomaly_at"),
    )
    return latest_df.select("sensor_id", "latest.*", "last_anomaly_at")


def stream_sensor_latest_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one row per sensor with its latest value and the time of its last anomaly.

    Both are max aggregates, so duplicates, late readings and replays need no special handling.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-state")
    path = f"{state_dir}/sensor_state"
    state_table = KeyedTable(
        spark, path, _SENSOR_STATE_SCHEMA, "sensor_id", _latest_per_sensor
    )
    states = timed(
        reading_stream(delivery, pace).filter(present("sensor_id", "value"))
    ).select(
        "sensor_id",
        "reading_id",
        "reading_time",
        "value",
        F.when(F.col("is_anomaly"), F.col("reading_time")).alias("last_anomaly_at"),
    )
    run_stream(states, state_table.upsert, state_dir, pace)
    return state_table.read()
