"""Skew-tolerant joins between events and master data."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.session import fits_broadcast, materialize, get_shuffle_partitions

_SALT_COLUMN = "_salt"


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a lookup table that has few rows per join key.

    Master data grows with the plant, so there is no broadcast hint: Spark broadcasts ``lookup_df``
    only if it is under the broadcast threshold. Otherwise both sides are shuffled, and adaptive
    query execution (AQE) splits skewed partitions by size. This requires both sides to come
    directly from a shuffle, which is not the case for a table just grouped by the join key.
    Wrapping the key in a no-op function hides that partitioning at no cost to a broadcast join.
    """
    wrapped_df = lookup_df.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(wrapped_df, list(keys), how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    salt: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join with salted keys, for narrow rows whose skew in bytes is too small to trigger AQE skew
    handling. ``salt`` must vary among rows with the same key.

    ``lookup_df`` is materialized, and broadcast if its files are within the broadcast threshold.
    Otherwise its rows are replicated once per salt value seen with their key, so only hot keys are
    heavily replicated. In that case ``df`` is read twice.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(salt), F.lit(get_shuffle_partitions(df)))
    )
    replicated_df = (
        salted_df.select(*keys, _SALT_COLUMN).distinct().join(lookup_df, list(keys))
    )
    # Without the repartition, Spark could leave both sides partitioned by the unsalted keys.
    return salted_df.join(
        replicated_df.repartition(*keys, _SALT_COLUMN), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by combines facts in one shuffle, without join fan-out.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
