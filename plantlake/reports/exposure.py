"""Machine conditions during the production of each order, used to decide which lots to put on hold.

Shifts start and end at a few times of day, which split the timeline into intervals (the ``stretch``
column). Each order's shifts map to a distinct set of intervals, so overlaps count once. Events are
pre-aggregated per machine and interval, then equi-joined to orders, which avoids a range join.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import present, sums
from plantlake.operators.dimensions import requires_ack
from plantlake.operators.joins import lookup, salted_join, union_by_name
from plantlake.operators.masters import get_machine_lines
from plantlake.operators.readings import flagged, timed
from plantlake.plant import Plant, open_plant
from plantlake.session import materialize, spread

_MINUTES_PER_DAY = 24 * 60
_COUNT_COLUMNS = ("readings", "anomalies", "alert_count", "severe_alerts")


def _minute_of_day(time_col: str) -> Column:
    """Parse an HH:mm string column to minutes since midnight, or null if it is invalid."""
    is_valid = F.col(time_col).rlike(r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z")
    return F.when(
        is_valid, F.expr(f"int(left({time_col}, 2)) * 60 + int(right({time_col}, 2))")
    )


def _make_interval_indexer(shifts: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps epoch minutes to an interval index."""
    # Safe to collect: there is at most one row per minute of the day, regardless of shift count.
    shift_times = shifts.select(F.explode(F.array("start", "end"))).distinct().collect()
    boundaries = sorted({0, *(minute for (minute,) in shift_times)})
    indexes_sql = ", ".join(
        str(bisect_right(boundaries, minute)) for minute in range(_MINUTES_PER_DAY)
    )

    def to_interval(epoch_minute: Column) -> Column:
        index_in_day = F.expr(f"array({indexes_sql})")[
            F.pmod(epoch_minute, F.lit(_MINUTES_PER_DAY))
        ]
        return F.floor(epoch_minute / _MINUTES_PER_DAY) * len(boundaries) + index_in_day

    return to_interval


def _order_periods(output: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return each shift's ``start`` and exclusive ``end`` in epoch minutes, per order and line."""
    shift_keys = ("order_id", "line_id", "production_date", "shift_id")
    order_shifts = (
        output.filter(present("output_id", *shift_keys)).select(*shift_keys).distinct()
    )
    midnight = F.unix_date("production_date").cast("bigint") * _MINUTES_PER_DAY
    overnight_offset = F.when(
        F.col("end") <= F.col("start"), _MINUTES_PER_DAY
    ).otherwise(0)
    return lookup(order_shifts, shifts, "shift_id", how="inner").select(
        "order_id",
        "line_id",
        (midnight + F.col("start")).alias("start"),
        (midnight + F.col("end") + overnight_offset).alias("end"),
    )


def _machine_interval_activity(
    plant: Plant, to_interval: Callable[[Column], Column]
) -> DataFrame:
    def group_by_interval(events: DataFrame, time_col: str) -> GroupedData:
        interval_index = to_interval(F.floor(F.unix_seconds(time_col) / 60)).alias(
            "stretch"
        )
        return events.filter(present("machine_id", time_col)).groupBy(
            "machine_id", interval_index
        )

    readings = group_by_interval(
        timed(plant.clean("sensor_readings"), period=None), "reading_time"
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(flagged()).alias("anomalies"),
        F.min(F.when(flagged(), F.col("reading_time"))).alias("first_anomaly"),
    )
    alerts = group_by_interval(plant.clean("alerts"), "triggered_at").agg(
        F.count("*").alias("alert_count"),
        F.count_if(requires_ack("severity")).alias("severe_alerts"),
    )
    return union_by_name(readings, alerts)


def trace_order_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings, anomalies and alerts during each order's shifts, per machine on its lines.

    A shift runs from its start time on the production date to the next occurrence of its end time.
    Output rows without an order, line, date or shift with valid times are excluded.
    """
    plant = open_plant(spark, data_dir)
    shift_times = (
        _minute_of_day(f"{name}_time").alias(name) for name in ("start", "end")
    )
    shifts = plant.raw("shifts").select("shift_id", *shift_times).dropna().distinct()
    to_interval = _make_interval_indexer(shifts)
    machines = get_machine_lines(plant.raw("machines"))
    periods = materialize(
        _order_periods(plant.raw("production_output"), shifts), "periods"
    )

    interval_index = F.explode(
        F.sequence(to_interval(F.col("start")), to_interval(F.col("end")) - 1)
    )
    order_intervals = periods.select(
        "order_id", "line_id", interval_index.alias("stretch")
    ).distinct()
    activity = lookup(
        _machine_interval_activity(plant, to_interval),
        machines,
        "machine_id",
        how="inner",
    )
    exposure = (
        lookup(activity, order_intervals, "line_id", "stretch", how="inner")
        .groupBy("order_id", "machine_id")
        .agg(*sums(*_COUNT_COLUMNS), F.min("first_anomaly").alias("first_anomaly"))
    )
    order_spans = periods.groupBy("order_id", "line_id").agg(
        F.timestamp_seconds(60 * F.min("start")).alias("first_start"),
        F.timestamp_seconds(60 * F.max("end")).alias("last_end"),
    )
    return (
        salted_join(
            spread(order_spans), machines, "line_id", salt="order_id", how="inner"
        )
        .join(exposure, ["order_id", "machine_id"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            *(
                "order_id",
                "machine_id",
                "first_start",
                "last_end",
                "readings",
                "anomalies",
            ),
            *("first_anomaly", "alert_count", "severe_alerts"),
        )
    )
