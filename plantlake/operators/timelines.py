"""Skew-tolerant running aggregates and as-of joins over each key's time-ordered events.

Hot keys are range-partitioned into equal-sized slices along the sort order, so even a sensor with a
stuck clock is split across tasks. The window runs within each slice, and the last row of each slice
carries its result forward to later slices. Rows of all other keys are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present
from plantlake.operators.joins import lookup, union_by_name
from plantlake.session import materialize

# Keys with at most this many rows are processed in a single partition.
HOT_KEY_THRESHOLD = 10_000


class _MergeableAggregate(NamedTuple):
    """An aggregate function and a combiner that merges an earlier and a later partial result."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


_SUM = _MergeableAggregate(
    F.sum, lambda earlier, later: or_zero(earlier) + or_zero(later)
)
_MAX = _MergeableAggregate(F.max, F.greatest)


class Timelines:
    """Time-ordered operations on the events of each non-null ``key``.

    ``reference_df`` is only used to detect hot keys and never affects results. Any table with
    similar row counts per key works, so pass the one that is cheapest to scan.
    """

    def __init__(
        self, reference_df: DataFrame, key: str, busy_above: int = HOT_KEY_THRESHOLD
    ) -> None:
        self.key = key
        hot_keys = reference_df.groupBy(key).count().filter(F.col("count") > busy_above)
        self.busy = materialize(hot_keys, "busy-keys")

    def sliced(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add a ``_slice`` id that is non-decreasing along ``order_by``, or null for non-hot keys.

        Ties are broken by a row hash. Range boundaries are randomly sampled, so they are only
        stable within a single action.
        """
        joined_df = lookup(
            df, self.busy.withColumnRenamed("count", "_traffic"), self.key
        )
        is_hot = present("_traffic")
        tiebreaker = F.xxhash64(*df.columns)
        hot_df = (
            joined_df.filter(is_hot)
            .drop("_traffic")
            .repartitionByRange(self.key, *order_by, tiebreaker)
        )
        non_hot_df = joined_df.filter(~is_hot).drop("_traffic")
        return union_by_name(
            hot_df.withColumn("_slice", F.spark_partition_id()), non_hot_df
        )

    def running_sum(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_col: str,
        value: Column,
        keep: Column,
    ) -> DataFrame:
        """Add the inclusive cumulative sum of ``value`` per key, then filter rows by ``keep``.

        ``order_by`` must start with the time column.
        """
        return self._walk(df, order_by, output_col, value, _SUM, keep)

    def as_of_join(
        self,
        probes: DataFrame,
        events: DataFrame,
        probe_time_col: str,
        event_time_col: str,
    ) -> DataFrame:
        """Left-join each probe row to its key's latest event at or before the probe time.

        Timestamp ties go to the greatest event by the remaining columns, in order. Both sides are
        unioned and sorted by time, so a probe is never paired with more than one event.
        """
        payload_cols = events.drop(self.key, event_time_col).columns
        timeline = union_by_name(
            probes.withColumn("_is_probe", F.lit(True)),
            events.withColumnRenamed(event_time_col, probe_time_col).withColumn(
                "_is_probe", F.lit(False)
            ),
        )
        is_probe = F.col("_is_probe")
        event = F.when(
            ~is_probe,
            F.struct(F.col(probe_time_col).alias(event_time_col), *payload_cols),
        )
        matched_df = self._walk(
            timeline, [probe_time_col, "_is_probe"], "_last", event, _MAX, is_probe
        )
        return matched_df.select(*probes.columns, "_last.*")

    def _walk(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_col: str,
        value: Column,
        agg: _MergeableAggregate,
        keep: Column,
    ) -> DataFrame:
        sliced_df = self.sliced(df, order_by)
        slice_window = Window.partitionBy(self.key, "_slice").orderBy(*order_by)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_slice_end = present("_slice") & F.isnull(F.lead("_slice").over(slice_window))
        partial_df = sliced_df.withColumns(
            {
                output_col: agg.aggregate(value).over(running_window),
                "_closes": is_slice_end,
            }
        )
        partial_df = materialize(
            partial_df.filter(keep | F.col("_closes")).drop("_width"), "timelines"
        )

        key_window = Window.partitionBy(self.key).orderBy("_slice")
        prefix_agg = agg.aggregate(output_col).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_df = partial_df.filter("_closes").select(
            self.key, "_slice", prefix_agg.alias("_carry")
        )
        # At most one row per slice is broadcast: only its first key can start in an earlier slice.
        prefix_df = F.broadcast(prefix_df.filter(present("_carry")))
        joined_df = partial_df.filter(keep).join(
            prefix_df, [self.key, "_slice"], "left"
        )
        return joined_df.select(
            *df.columns, agg.combine("_carry", output_col).alias(output_col)
        )
