"""Deduplication and SCD Type 2 history for records that arrive in successive batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Version assigned to rows that predate the first run. Treated as older than every other version.
INITIAL_VERSION = "initial"


def with_initial_version(df: DataFrame) -> DataFrame:
    return df.withColumn("version", F.lit(INITIAL_VERSION))


def get_latest_by_key(
    df: DataFrame, key: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``key``, keeping the complete row with the latest ``version``.

    Ties within a version go to the greatest row by ``tiebreakers`` and then the other columns, with
    nulls lowest. Using a max aggregate makes the result idempotent and independent of batch order,
    and lets hot keys be partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (key, *tiebreakers)]
    version_order = F.nullif("version", F.lit(INITIAL_VERSION)).alias("age")
    latest_df = df.groupBy(key).agg(
        F.max(F.struct(version_order, *tiebreakers, *other_cols)).alias("winner")
    )
    return latest_df.select(key, "winner.*").select(df.columns)


def build_scd2_history(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of each key's ``tracked_cols`` from snapshots.

    Duplicates within a snapshot resolve to the greatest tuple of tracked values. A key missing from
    a snapshot is treated as unchanged. The windows process one row per key and snapshot.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    changes = (
        snapshots.groupBy(key, F.col(time_col).alias("valid_from"))
        .agg(F.max(F.struct(*tracked_cols)).alias("state"))
        .withColumn("before", F.lag("state").over(key_window))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
    )
    is_current = F.isnull("valid_to").alias("is_current")
    return changes.select(key, "valid_from", "valid_to", "state.*", is_current)
