"""Iterative sigma clipping: per-group statistics after outlier removal.

Each pass drops values more than a given number of standard deviations from the mean of the
remaining values, until a pass drops nothing. Values are first aggregated into a histogram. A group
with a small histogram is then clipped within a single task. Larger groups stay distributed, with
each pass running as an aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import weighted_mean
from plantlake.operators.joins import lookup, union_by_name
from plantlake.session import IterationCheckpointer, materialize

# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
TOLERANCE = 1e-9

_RESULT_SCHEMA = (
    "value_count bigint, kept_count bigint, passes int, centre double, deviation double"
)
_RESULT_COLUMNS = [field.split()[0] for field in _RESULT_SCHEMA.split(",")]


def _clip_local(histogram: DataFrame, key_col: str, sigmas: float) -> DataFrame:
    def clip_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        total_count, passes = counts.sum(), 0
        while True:
            inlier_count = counts.sum()
            mean = (values * counts).sum() / inlier_count
            distance = np.abs(values - mean)
            stddev = np.sqrt((distance * distance * counts).sum() / inlier_count)
            is_inlier = distance <= sigmas * stddev + TOLERANCE
            if is_inlier.all():
                return total_count, inlier_count, passes, mean, stddev
            values = values[is_inlier]
            counts = counts[is_inlier]
            passes = passes + 1

    @F.pandas_udf(_RESULT_SCHEMA)
    def clip_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, values, counts), columns=_RESULT_COLUMNS)

    groups = histogram.groupBy(key_col).agg(
        F.collect_list(F.struct("value", "count")).alias("bars")
    )
    return groups.select(
        key_col, clip_udf("bars.value", "bars.count").alias("clipped")
    ).select(key_col, "clipped.*")


def _clip_distributed(
    histogram: DataFrame, groups: DataFrame, key_col: str, sigmas: float
) -> DataFrame:
    """Clip large groups. Inliers always form an interval, so tracking its bounds is sufficient."""
    state = groups.select(
        key_col,
        "value_count",
        F.lit(0).cast("bigint").alias("kept_count"),
        F.lit(-1).alias("passes"),
        F.lit(-np.inf).alias("low"),
        F.lit(np.inf).alias("high"),
        F.lit(True).alias("moving"),
    )
    state_cols = [key_col, "value_count", "kept_count", "passes", "low", "high"]
    max_distance = sigmas * F.col("deviation") + TOLERANCE
    has_changed = F.col("kept") != F.col("kept_count")
    checkpointer = IterationCheckpointer("clipping")
    while not (unconverged := state.where("moving").select(state_cols)).isEmpty():
        inliers = lookup(histogram, unconverged, key_col, how="inner")
        inliers = inliers.where(F.col("value").between(F.col("low"), F.col("high")))
        means = inliers.groupBy(key_col).agg(
            weighted_mean("value", "count").alias("centre")
        )
        stddev = F.sqrt(weighted_mean((F.col("value") - F.col("centre")) ** 2, "count"))
        stats = (
            lookup(inliers, means, key_col)
            .groupBy(*state_cols, "centre")
            .agg(F.sum("count").alias("kept"), stddev.alias("deviation"))
        )
        next_state = stats.withColumns(
            {
                "moving": has_changed,
                "passes": F.col("passes") + has_changed.cast("int"),
                "kept_count": F.col("kept"),
                "low": F.greatest("low", F.col("centre") - max_distance),
                "high": F.least("high", F.col("centre") + max_distance),
            }
        )
        state = checkpointer.advance(
            union_by_name(next_state, state.where(~F.col("moving")))
        )
    return state.select(key_col, *_RESULT_COLUMNS)


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    sigmas: float = 3.0,
    values_per_task: int = 200_000,
) -> DataFrame:
    """Sigma-clip non-null ``value_col`` per non-null ``key_col``. Return value_count, kept_count,
    passes (those that dropped values), and the final mean (centre) and population stddev (deviation).

    Groups with more than ``values_per_task`` distinct values are never collected into one task.
    """
    if sigmas < 1:
        raise ValueError("Below one standard deviation a pass could drop every value.")
    histogram = materialize(
        df.groupBy(key_col, F.col(value_col).alias("value")).count(), "histogram"
    )
    group_sizes = histogram.groupBy(key_col).agg(
        F.count("*").alias("bars"), F.sum("count").alias("value_count")
    )
    large_groups = group_sizes.where(F.col("bars") > values_per_task)
    if large_groups.isEmpty():
        return _clip_local(histogram, key_col, sigmas)
    large_histogram = materialize(
        lookup(histogram, large_groups, key_col, how="left_semi"), "histogram"
    )
    return union_by_name(
        _clip_local(
            lookup(histogram, large_groups, key_col, how="left_anti"), key_col, sigmas
        ),
        _clip_distributed(large_histogram, large_groups, key_col, sigmas),
    )
