"""Trailing time-window aggregates computed in linear time.

A sliding window frame, like a range join, costs O(rows * rows per window). Instead, time is split
into slices whose boundaries repeat every window duration. Each window then consists of the tail of
one slice, some full slices and the head of the current row's slice. Heads and tails are running
aggregates, and no task sorts more than two slices of one key. Keys with more rows use finer slices.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantlake.functions.measures import pushdown_barrier, or_zero, present
from plantlake.functions.times import to_micros, time_bucket_start
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.timelines import Timelines

# A slice holds only about this factor times sqrt(n) rows, even if a key's n rows are in one window.
_ROWS_PER_SLICE_ROOT = 4


def _add_expiry_rows(rows: DataFrame, time_col: str, duration: timedelta) -> DataFrame:
    """Emit each row twice, with ``_at`` as its event time and as its expiry time (``_echo``)."""
    exploded_df = rows.withColumn("_echo", F.explode(F.lit([False, True])))
    offset = F.when(F.col("_echo"), to_micros(duration)).otherwise(0)
    return exploded_df.withColumn("_at", F.unix_micros(time_col) + offset)


def _tail(key: str, include_now: bool = True) -> WindowSpec:
    """Return the frame from the current time to the slice end, covering rows not yet expired."""
    descending_window = Window.partitionBy(key, "_slice").orderBy(F.desc("_at"))
    return descending_window.rangeBetween(
        Window.unboundedPreceding, 0 if include_now else -1
    )


def _head(key: str, include_now: bool) -> WindowSpec:
    ascending_window = Window.partitionBy(key, "_slice").orderBy("_at")
    return ascending_window.rangeBetween(
        Window.unboundedPreceding, 0 if include_now else -1
    )


def count_trailing_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    duration: timedelta,
) -> DataFrame:
    """Count events with the same key within ``duration`` before each probe, both ends inclusive.

    Adds ``events``, ``first_event_at`` and ``last_event_at`` to the probes.
    """
    timeline = union_by_name(
        probes.withColumn("_at", F.unix_micros(probe_time_col)),
        _add_expiry_rows(
            events.groupBy(key, event_time_col).count(), event_time_col, duration
        ),
    ).withColumn("_slice", time_bucket_start(F.col("_at"), duration))
    is_expiry = F.col("_echo")
    frames = ((is_expiry, _tail(key)), (~is_expiry, _head(key, include_now=True)))

    def aggregate_frames(agg_func, name: str) -> list[Column]:
        return [
            agg_func(F.when(condition, F.col(name))).over(frame)
            for condition, frame in frames
        ]

    tail_count, head_count = map(or_zero, aggregate_frames(F.sum, "count"))
    counts_df = timeline.select(
        *probes.columns,
        "_echo",
        (tail_count + head_count).alias("events"),
        F.least(*aggregate_frames(F.min, event_time_col)).alias("first_event_at"),
        F.greatest(*aggregate_frames(F.max, event_time_col)).alias("last_event_at"),
    )
    return counts_df.filter(is_expiry.isNull()).drop("_echo")


def _moments(value: Column, frame: WindowSpec | None = None) -> Column:
    """Return the count, mean and sum of squared deviations of non-null values; all 0 if none."""
    aggregates = (F.count(value), F.avg(value), F.var_pop(value))
    count, mean, variance = (agg.over(frame) if frame else agg for agg in aggregates)
    return F.struct(
        count.alias("n"),
        or_zero(mean).alias("mean"),
        or_zero(variance * count).alias("squares"),
    )


def _empty_moments() -> Column:
    return F.expr("named_struct('n', 0L, 'mean', 0D, 'squares', 0D)")


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge moments with the parallel variance algorithm (Chan, Golub and LeVeque, 1979).

    Values are never subtracted out, so an expired outlier leaves no floating-point error.
    """
    count = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    weight = right["n"] / F.greatest(count, F.lit(1))
    return F.struct(
        count.alias("n"),
        (left["mean"] + delta * weight).alias("mean"),
        (left["squares"] + right["squares"] + delta * delta * left["n"] * weight).alias(
            "squares"
        ),
    )


def _with_pooled_moments(
    rows: DataFrame, name: str, moments: Column, frame: WindowSpec
) -> DataFrame:
    """Add the pooled moments over a running frame. For numerical stability, deviations are taken
    from the first mean in the frame, which stays the same as the frame grows."""
    reference_df = rows.withColumn(
        name, F.first(moments["mean"], ignorenulls=True).over(frame)
    )
    delta = or_zero(moments["mean"] - F.col(name))
    count = F.sum(moments["n"]).over(frame)
    mean_shift = F.sum(moments["n"] * delta).over(frame) / count
    sum_squares = F.sum(moments["squares"] + moments["n"] * delta * delta).over(frame)
    pooled = F.struct(
        or_zero(count).alias("n"),
        or_zero(F.col(name) + mean_shift).alias("mean"),
        F.greatest(sum_squares - count * mean_shift * mean_shift, F.lit(0.0)).alias(
            "squares"
        ),
    )
    return reference_df.withColumn(name, pooled)


def _slice_start(time_micros: Column, duration: timedelta) -> Column:
    """Return the start of a timestamp's slice. A null ``_width`` defaults to ``duration``."""
    offset = time_micros - time_bucket_start(time_micros, duration)
    return time_micros - F.coalesce(offset % F.col("_width"), offset)


def _aggregate_full_slices(
    rows: DataFrame, key: str, time_col: str, value_col: str, duration: timedelta
) -> DataFrame:
    """For each key and ``_slice``, pool the moments of earlier slices that all its windows cover.

    Uses the same tail and head decomposition, applied to slices instead of rows.
    """
    slice_start = F.timestamp_micros(
        _slice_start(F.unix_micros(time_col), duration)
    ).alias("_start")
    slices = rows.groupBy(key, slice_start).agg(
        _moments(F.col(value_col)).alias("_moments")
    )
    is_expiry = F.col("_echo")
    moments = F.col("_moments")
    return (
        _add_expiry_rows(slices, "_start", duration)
        .withColumn("_slice", time_bucket_start(F.col("_at"), duration))
        .transform(
            _with_pooled_moments,
            "_tail",
            F.when(is_expiry, moments),
            _tail(key, include_now=False),
        )
        .filter(~is_expiry)
        .transform(
            _with_pooled_moments, "_head", moments, _head(key, include_now=False)
        )
        .withColumn("_whole", _merge_moments(F.col("_tail"), F.col("_head")))
        .select(key, F.col("_at").alias("_slice"), "_whole")
    )


def with_trailing_moments(
    rows: DataFrame,
    timelines: Timelines,
    time_col: str,
    value_col: str,
    duration: timedelta,
) -> DataFrame:
    """Compute rolling statistics per key over ``[t - duration, t)`` for each row at time ``t``.

    Adds ``baseline_count``, ``baseline_mean`` and ``baseline_deviation`` (sample standard
    deviation). A hot key's slice count is proportional to the square root of its row count; other
    keys use one slice per ``duration``. ``rows`` is read twice.
    """
    key, is_expiry = timelines.key, F.col("_echo")
    slice_width = F.ceil(
        to_micros(duration) / F.ceil(F.sqrt("count") / _ROWS_PER_SLICE_ROOT)
    )
    joined_df = lookup(
        rows, timelines.busy.select(key, slice_width.alias("_width")), key
    )
    full_slices = _aggregate_full_slices(
        joined_df.filter(present("_width")), key, time_col, value_col, duration
    )
    merged_df = (
        _add_expiry_rows(joined_df, time_col, duration)
        .withColumn("_slice", _slice_start(F.col("_at"), duration))
        .withColumn("_tail", _moments(F.when(is_expiry, F.col(value_col)), _tail(key)))
        .filter(~is_expiry)
        .withColumn("_head", _moments(F.col(value_col), _head(key, include_now=False)))
        .join(full_slices, [key, "_slice"], "left")
        .withColumn("_whole", F.coalesce("_whole", _empty_moments()))
        .withColumn("_older", _merge_moments(F.col("_tail"), F.col("_whole")))
        .withColumn(
            "_all", pushdown_barrier(_merge_moments(F.col("_older"), F.col("_head")))
        )
    )
    count = F.col("_all.n")
    return merged_df.select(
        *rows.columns,
        count.alias("baseline_count"),
        F.when(count > 0, F.col("_all.mean")).alias("baseline_mean"),
        F.when(count > 1, F.sqrt(F.col("_all.squares") / (count - 1))).alias(
            "baseline_deviation"
        ),
    )
