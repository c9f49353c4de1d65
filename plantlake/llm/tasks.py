"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.arrays import find_run_boundaries
from plantlake.llm.texts import CHUNK_BYTES, iter_text_chunks
from plantlake.session import ship_library, spread

Batches = Iterable[pa.RecordBatch]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF. ``func`` receives a chunk of texts and the matching rows of
    any additional columns, and returns one value per text."""
    ship_library(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0], chunk_bytes)
        extra_columns = columns[1:]
        return pa.concat_arrays(
            [
                func(texts, *(column[rows] for column in extra_columns))
                for rows, texts in chunks
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Release memory so that an idle worker does not starve others on the same executor.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def map_groups(
    df: DataFrame,
    key: str,
    order_by: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, which makes one call per group, this scales to millions of tiny groups.
    """
    sorted_df = spread(df, key).sortWithinPartitions(key, order_by)
    return map_batches(
        sorted_df, lambda batches: map(func, _rebatch_by_group(batches, key)), schema
    )
