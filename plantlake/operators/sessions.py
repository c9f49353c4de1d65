"""Gap-based sessionization of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.times import to_micros, time_bucket_start
from plantlake.operators.joins import lookup


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    least: str | None = None,
) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to rows spanning ``start_col`` to ``end_col``.

    Within each group of non-null keys, a row begins a new session if it starts more than ``gap``
    after all earlier rows have ended. For point-in-time events, pass the same column twice. If
    ``least`` names a column, its minimum per session is added as ``session_least``.

    Rows starting in the same time bucket of width ``gap`` always share a session. Rows are therefore
    pre-aggregated by bucket and only the buckets are sorted, however many rows a key has.
    """
    agg_specs = {"session_end": (F.max, end_col)} | (
        {"session_least": (F.min, least)} if least else {}
    )
    bucketed_df = df.withColumn(
        "_slice", time_bucket_start(F.unix_micros(start_col), gap)
    )
    buckets = bucketed_df.groupBy(*keys, "_slice").agg(
        F.min(start_col).alias("_first"),
        *(
            agg_func(source_col).alias(name)
            for name, (agg_func, source_col) in agg_specs.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    max_prior_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.unix_micros("_first") - F.unix_micros(max_prior_end) <= to_micros(
        gap
    )
    session_window = Window.partitionBy(*keys, "session_start")
    session_aggs = {
        name: agg_func(name).over(session_window)
        for name, (agg_func, _) in agg_specs.items()
    }
    sessions = (
        buckets.withColumn(
            "_opens", F.when(is_within_gap, None).otherwise(F.col("_first"))
        )
        .withColumn("session_start", F.max("_opens").over(key_window))
        .withColumns(session_aggs)
        .select(*keys, "_slice", "session_start", *agg_specs)
    )
    return lookup(bucketed_df, sessions, *keys, "_slice").drop("_slice")
