"""Distributed table of next-byte counts per context, which grows with the corpus.

Each context has its own counts, and no single process holds them all. Counts are sharded by context
hash into *ranges*, whose number scales with the corpus. Samples (*situations*: a context and its
next byte) are joined to the counts in *blocks*. Each block deduplicates its keys before looking
them up, so frequent contexts do not become hot keys. Lookup requests and responses are shuffled as
compressed arrays to avoid the overhead of one Spark row per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import lengths_to_offsets, find_run_boundaries, mix64
from plantlake.llm.situations import BYTE_SHIFT
from plantlake.llm.tasks import Batches, map_batches
from plantlake.operators.joins import union_by_name
from plantlake.session import materialize, get_shuffle_partitions, spread

NUM_PREDICTORS = 5

_PRIOR_COUNT = np.float32(0.25)
# Bin edges for bucketing counts into evidence levels.
_EVIDENCE_BOUNDS = (0.5, 2.5, 16, 256)
NUM_EVIDENCE_LEVELS = len(_EVIDENCE_BOUNDS) + 1
_STEPS_PER_LOGIT = 128

# A block holds at most 2**_BLOCK_BITS samples.
_BLOCK_BITS = 19
_SITUATIONS_PER_RANGE = 1 << 17


def _compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress(blob: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(blob[8:], int.from_bytes(blob[:8]), "zstd"), dtype
    )


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, byte-shuffling them first so that small values compress well."""
    return _compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)


def _unpack(blob: bytes) -> np.ndarray:
    return _decompress(blob, np.uint8).reshape(8, -1).T.flatten().view(np.int64)


def _to_single_row_batch(**fields: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields])


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # The C allocator would otherwise retain the memory of freed block-sized arrays.
        pa.system_memory_pool().release_unused()

    return map_batches(rows, process_partition, schema)


def _keys(samples: np.ndarray) -> np.ndarray:
    """Pack the predictor index, context and next byte into a 43-bit key per predictor and sample.

    The contexts are the last one to four bytes, and the last byte with the current word prefix.
    """
    history = samples & 0xFFFFFFFF
    word = samples >> BYTE_SHIFT + 8 & 0xFFFFFF
    contexts = np.stack(
        [*(history >> shift for shift in (24, 16, 8, 0)), history >> 24 << 24 | word]
    )
    return (
        np.arange(NUM_PREDICTORS)[:, None] << 32 | contexts
    ) << 8 | samples >> BYTE_SHIFT & 0xFF


class _KeyLookups:
    """A block's distinct keys by range. ``numbers`` maps (predictor, sample) to a key index."""

    def __init__(self, samples: np.ndarray, ranges: int) -> None:
        indexed_keys = np.sort(_keys(samples) << _BLOCK_BITS | np.arange(len(samples)))
        boundaries = find_run_boundaries(indexed_keys.ravel() >> _BLOCK_BITS)
        keys = indexed_keys.ravel()[boundaries[:-1]] >> _BLOCK_BITS
        range_ids = (mix64(keys.view(np.uint64) >> 8) % ranges).astype(
            np.min_scalar_type(ranges)
        )
        order = np.argsort(range_ids, kind="stable")
        self._keys = keys[order]
        self._owners = range_ids[order]

        ranks = np.empty(len(keys), np.int32)
        self.numbers = np.empty(indexed_keys.shape, np.int32)
        ranks[order] = np.arange(len(keys))
        ranks = np.repeat(ranks, np.diff(boundaries)).reshape(indexed_keys.shape)
        np.put_along_axis(
            self.numbers, indexed_keys & (1 << _BLOCK_BITS) - 1, ranks, axis=1
        )

    def by_range(self) -> Iterator[tuple[int, bytes, slice]]:
        """Yield each range's ID, its compressed delta-encoded keys, and their index slice."""
        for start, stop in pairwise(find_run_boundaries(self._owners).tolist()):
            key_slice = slice(start, stop)
            yield int(self._owners[start]), _pack(
                np.diff(self._keys[key_slice], prepend=0)
            ), key_slice


def _predict_bit_logits(
    query_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray, counted: bool
) -> np.ndarray:
    """Predict each bit of each query key's byte, most significant first. Each int16 result holds
    the quantized logit of the true bit value, with the evidence level in the low three bits.
    """
    prefix_sums = lengths_to_offsets(counts)
    predictions = np.empty((len(query_keys), 8), np.int16)

    def count_prefix_matches(suffix_bits: int) -> np.ndarray:
        min_key = query_keys >> suffix_bits << suffix_bits
        start = np.searchsorted(keys, min_key)
        stop = np.searchsorted(keys, min_key + (1 << suffix_bits))
        return prefix_sums[stop] - prefix_sums[start] - counted

    total = count_prefix_matches(8)
    for bit in range(8):
        matches = count_prefix_matches(7 - bit)
        odds = (np.float32(matches) + _PRIOR_COUNT) / (
            np.float32(total - matches) + _PRIOR_COUNT
        )
        quantized_logits = np.rint(
            np.log(odds).clip(-31, 31) * _STEPS_PER_LOGIT
        ).astype(np.int16)
        levels = sum((total > bound).view(np.int8) for bound in _EVIDENCE_BOUNDS)
        predictions[:, bit], total = quantized_logits << 3 | levels, matches
    return predictions


class ContextBlock(NamedTuple):
    """A block of samples, their caller-supplied ``values``, and the predictions for their keys."""

    situations: np.ndarray
    values: np.ndarray
    numbers: np.ndarray
    answers: np.ndarray

    def predictions(self, sample_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the true value's logit and the evidence level per predictor, sample and bit."""
        encoded = self.answers.take(self.numbers[:, sample_slice], axis=0)
        return (encoded >> 3) * np.float32(1 / _STEPS_PER_LOGIT), encoded & 7


def build_context_blocks(samples_df: DataFrame) -> DataFrame:
    """Pack two ``bigint`` columns, samples and their values, into a materialized block table."""
    block_size = 1 << _BLOCK_BITS

    def pack_block(table: pa.Table) -> pa.RecordBatch:
        return _to_single_row_batch(
            items=_pack(table[0].to_numpy()), values=_pack(table[1].to_numpy())
        )

    def split_into_blocks(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= block_size:
                table = pa.Table.from_batches(buffer)
                yield pack_block(table[:block_size])
                buffer = table[block_size:].to_batches()
        if sum(map(len, buffer)):
            yield pack_block(pa.Table.from_batches(buffer))

    blocks_df = _map_rows(samples_df, split_into_blocks, "items binary, values binary")
    return materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


@dataclass(frozen=True)
class BlockPredictions:
    """Sample blocks and the predictions looked up for them in each hash range."""

    blocks: DataFrame
    answers: DataFrame
    ranges: int

    def stored(self) -> BlockPredictions:
        return BlockPredictions(
            self.blocks, materialize(self.answers, "evidence"), self.ranges
        )

    def map(
        self, func: Callable[[Iterable[ContextBlock]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the blocks in each partition."""
        ranges = self.ranges

        def assemble_blocks(batches: Batches) -> Iterator[ContextBlock]:
            for _, (block, *responses) in groupby(
                _iter_rows(batches), itemgetter("block")
            ):
                samples = _unpack(block["items"])
                key_indices = _KeyLookups(samples, ranges).numbers
                predictions = np.concatenate(
                    [_decompress(row["answers"], np.int16) for row in responses]
                )
                yield ContextBlock(
                    samples,
                    _unpack(block["values"]),
                    key_indices,
                    predictions.reshape(-1, 8),
                )

        # A block's row has a null range, so it sorts before its prediction rows.
        combined_df = spread(union_by_name(self.blocks, self.answers), "block")
        combined_df = combined_df.sortWithinPartitions("block", "range")
        return _map_rows(
            combined_df, lambda batches: func(assemble_blocks(batches)), schema
        )


@dataclass(frozen=True)
class PredictorCounts:
    """Exact ``counts`` for every key in a corpus, stored as one row per non-empty hash range."""

    counts: DataFrame
    ranges: int

    def evidence(self, blocks_df: DataFrame, counted: bool = False) -> BlockPredictions:
        """Look up bit predictions, using leave-one-out counts if the samples were ``counted``."""
        ranges = self.ranges

        def build_requests(batches: Batches) -> Batches:
            for row in _iter_rows(batches):
                for range_id, keys, _ in _KeyLookups(
                    _unpack(row["items"]), ranges
                ).by_range():
                    yield _to_single_row_batch(
                        range=range_id, block=row["block"], keys=keys
                    )

        def look_up_predictions(batches: Batches) -> Batches:
            for range_id, group in groupby(_iter_rows(batches), itemgetter("range")):
                rows, keys, counts = (
                    list(group),
                    np.empty(0, np.int64),
                    np.empty(0, np.int64),
                )
                if rows[0]["block"] is None:
                    counts_row = rows.pop(0)
                    keys = _unpack(counts_row["keys"]).cumsum()
                    counts = _unpack(counts_row["counts"])
                if not rows:
                    continue
                keys_per_block = [_unpack(row["keys"]).cumsum() for row in rows]
                query_keys = np.sort(np.concatenate(keys_per_block))
                query_keys = query_keys[find_run_boundaries(query_keys)[:-1]]
                predictions = _predict_bit_logits(query_keys, keys, counts, counted)
                for row, block_keys in zip(rows, keys_per_block):
                    blob = _compress(
                        predictions.take(
                            np.searchsorted(query_keys, block_keys), axis=0
                        )
                    )
                    yield _to_single_row_batch(
                        block=row["block"], range=range_id, answers=blob
                    )

        schema = "range bigint, block bigint, keys binary"
        combined_df = union_by_name(
            self.counts,
            _map_rows(blocks_df.select("block", "items"), build_requests, schema),
        )
        combined_df = spread(combined_df, "range").sortWithinPartitions(
            "range", "block"
        )
        predictions_df = _map_rows(
            combined_df,
            look_up_predictions,
            "block bigint, range bigint, answers binary",
        )
        return BlockPredictions(blocks_df, predictions_df, ranges)


def count_predictor_keys(blocks_df: DataFrame, num_samples: int) -> PredictorCounts:
    """Aggregate key counts over blocks holding ``num_samples`` distinct samples and their counts."""
    ranges = max(
        get_shuffle_partitions(blocks_df),
        math.ceil(num_samples / _SITUATIONS_PER_RANGE),
    )

    def compute_partial_counts(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            lookups = _KeyLookups(_unpack(row["items"]), ranges)
            counts = np.tile(_unpack(row["values"]), NUM_PREDICTORS)
            counts = np.bincount(lookups.numbers.ravel(), counts)
            for range_id, keys, key_slice in lookups.by_range():
                yield _to_single_row_batch(
                    range=range_id, keys=keys, counts=_pack(counts[key_slice])
                )

    def merge_counts(batches: Batches) -> Batches:
        for range_id, group in groupby(_iter_rows(batches), itemgetter("range")):
            partials = [
                (_unpack(row["keys"]).cumsum(), _unpack(row["counts"])) for row in group
            ]
            keys, counts = map(np.concatenate, zip(*partials))
            order = np.argsort(keys, kind="stable")
            run_starts = find_run_boundaries(keys[order])[:-1]
            keys = keys[order[run_starts]]
            counts = np.add.reduceat(counts[order], run_starts)
            yield _to_single_row_batch(
                range=range_id,
                keys=_pack(np.diff(keys, prepend=0)),
                counts=_pack(counts),
            )

    schema = "range bigint, keys binary, counts binary"
    partials_df = spread(_map_rows(blocks_df, compute_partial_counts, schema), "range")
    counts_df = _map_rows(
        partials_df.sortWithinPartitions("range"), merge_counts, schema
    )
    return PredictorCounts(materialize(counts_df, "contexts"), ranges)
