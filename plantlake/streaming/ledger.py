"""Deduplicate a stream, regardless of how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import clamp
from plantlake.functions.times import CALENDAR
from plantlake.operators.joins import join_null_safe
from plantlake.session import range_partition
from plantlake.sources.partitioned import PartitionedTable, build_id_range_filter


def partition_day(timestamp: Column | str) -> Column:
    """Return the daily partition value, clamped to the calendar's first and last day."""
    return clamp(F.to_date(timestamp), CALENDAR.first_day, CALENDAR.last_day)


def partition_week(timestamp: Column | str) -> Column:
    """Return the weekly partition value (a Monday), used where daily files would be too small."""
    return F.trunc(partition_day(timestamp), "week")


def reading_date() -> Column:
    """Parse the date prefix of a raw reading's timestamp, even if the rest is malformed."""
    return F.substring("timestamp", 1, 10).try_cast("date")


class DeduplicatingLedger:
    """An append-only table that stores each distinct row of a stream exactly once.

    A streaming ``dropDuplicates`` without a watermark would keep every row ever seen in executor
    state. A duplicate has the same timestamp and ID as its original, so a batch only needs to be
    compared with the stored files for its own dates, within its ID range for each date.

    ``partition`` computes the ``partition_by`` column from an input row. The table may have more
    columns than the stream; ``stored_as`` maps input columns to their stored names where they
    differ. ``identity`` is the deduplication key and defaults to all columns.

    For large batches, ``dated_by`` names the column that the partitions derive from. Each batch is
    then range-partitioned on it, and that partitioning is used for both deduplication and writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        id_column: str,
        partition: Column,
        partition_by: str,
        stored_as: Mapping[str, str] | None = None,
        identity: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> None:
        self.table = PartitionedTable(
            spark, path, f"{ddl}, batch_id bigint", partition_by
        )
        self._id_column = id_column
        self._partition = partition
        self._stored_as = stored_as or {}
        self._identity = list(identity)
        self._dated_by = dated_by

    def admit(
        self,
        df: DataFrame,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        preserves_partitioning: bool = True,
    ) -> DataFrame:
        """Apply ``transform`` to unseen rows, then append and return the result.

        A replayed batch returns the rows already written for it. ``preserves_partitioning``
        indicates that ``transform`` does not shuffle rows.
        """
        if self.table.note != batch_id:
            self.record(transform(self.unseen(df)), batch_id, preserves_partitioning)
        return self.table.read_last_written().filter(F.col("batch_id") == batch_id)

    def record(
        self, new_df: DataFrame, batch_id: int, preserves_partitioning: bool = True
    ) -> None:
        """Append the ``unseen`` rows of a batch."""
        self.table.free_retired()
        new_df = new_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.table.append(
            new_df,
            note=batch_id,
            gathered=preserves_partitioning and bool(self._dated_by),
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows not yet in the table, with the partition column added."""
        if self._dated_by:
            return self._filed(
                range_partition(self._not_stored(df, df), self._dated_by).distinct()
            )
        return self._filed(self._not_stored(df.distinct(), df))

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.table.partition_by, self._partition)

    def _not_stored(self, df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Anti-join ``df``, a subset of ``batch_df``, against the stored rows."""
        if not self.table.partitions:
            return df
        join_keys = self._identity or df.columns
        id_ranges = self.table.id_spans(self._filed(batch_df), self._id_column)
        stored_df = (
            self.table.read(id_ranges.keys())
            .select(
                *(
                    F.col(self._stored_as.get(name, name)).alias(name)
                    for name in join_keys
                )
            )
            .filter(build_id_range_filter(self._id_column, id_ranges.values()))
        )
        return join_null_safe(df, stored_df, join_keys, "left_anti")
