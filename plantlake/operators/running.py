"""Skew-tolerant running totals and row numbers for any group size and sort order.

A plain window sorts each group in one task, which fails when a group holds a third of all rows.
Instead, rows are evenly range-partitioned by the group and sort columns. The window runs within
each partition, and one summary row per partition supplies the offset from earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present
from plantlake.operators.joins import join_null_safe
from plantlake.session import is_small, materialize

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carry"


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the per-group cumulative sum of a non-null ``value``, including the current row.

    Sorts ascending with nulls first. Rows tied on ``order_by`` share a task, so pre-aggregate ties.
    """
    # Range boundaries are randomly sampled, so materialize to give both passes the same partitions.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    running_window = Window.partitionBy(*keys, _RANGE_COLUMN).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums = partitioned_df.withColumn(
        output_col, F.sum(value).over(running_window)
    )
    if len(partitioned_df.inputFiles()) <= 1:
        return partial_sums.drop(_RANGE_COLUMN)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*keys, _RANGE_COLUMN)
        .agg(F.sum(value).alias(_CARRY_COLUMN))
        .withColumn(_CARRY_COLUMN, F.sum(_CARRY_COLUMN).over(preceding_window))
        .filter(present(_CARRY_COLUMN))
    )
    # At most one offset per partition: only its first group can start in an earlier partition.
    joined_df = join_null_safe(
        partial_sums, F.broadcast(offsets), [*keys, _RANGE_COLUMN], "left"
    )
    return joined_df.withColumn(
        output_col, or_zero(_CARRY_COLUMN) + F.col(output_col)
    ).drop(_RANGE_COLUMN, _CARRY_COLUMN)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group in the given order. Empty ``keys`` numbers globally."""
    if is_small(df):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint"))
    return running_sum(df, keys, order_by, output_col, F.lit(1))
