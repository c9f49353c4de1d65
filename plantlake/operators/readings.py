"""Filters and predicates on readings, shared by the sensor jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import present
from plantlake.functions.times import CALENDAR, Period
from plantlake.operators.cleaning import with_reading_time
from plantlake.schemas import BROKEN_PROBE_VALUE


def timed(readings: DataFrame, period: Period | None = CALENDAR) -> DataFrame:
    """Add ``reading_time`` and keep rows with a valid timestamp in ``period`` (None for any)."""
    if period:
        readings = readings.filter(period.covers_text("timestamp"))
    return with_reading_time(readings).filter(present("reading_time"))


def flagged() -> Column:
    """Return whether the source flagged a reading as an anomaly, treating null as false."""
    return F.col("is_anomaly").eqNullSafe(True)


def is_valid_measurement() -> Column:
    """Return whether a reading's value is neither null nor the broken-probe sentinel."""
    return present("value") & (F.col("value") != BROKEN_PROBE_VALUE)


def breach_direction() -> Column:
    """Return 'high' or 'low' if strictly beyond a limit, else null. Null limits are ignored."""
    value = F.col("value")
    return F.when(value > F.col("upper_limit"), "high").when(
        value < F.col("lower_limit"), "low"
    )
