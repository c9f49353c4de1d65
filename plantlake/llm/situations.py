"""Exact counts of the byte contexts in a corpus.

A *context* packs a byte, the four preceding bytes and a hash of its word prefix into 64 bits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlake.llm.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from plantlake.llm.tasks import Batches, map_batches
from plantlake.llm.texts import SPACE_BYTE, LOWER_CASE, Words, iter_text_chunks
from plantlake.session import materialize, get_shuffle_partitions, spread

_END_OF_TEXT = ord("\n")
_HISTORY_BYTES = 4
# Context layout, from low to high bits: four history bytes, the current byte, the word prefix hash.
BYTE_SHIFT, _WORD_SHIFT = 32, 40

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Number of contexts a task buffers for map-side aggregation before flushing counts to the shuffle.
_HELD_SITUATIONS = 12 << 20
_RANGES_PER_PARTITION = 32


def _word_prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the word prefix before each byte to 32 bits by summing hashed (byte, position) pairs."""
    lengths = np.diff(
        np.flatnonzero((data == SPACE_BYTE) | (data == _END_OF_TEXT)), prepend=-1
    )
    starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), lengths
    )
    terms = ((positions + 1) << 8 | data) * np.uint32(0x9E3779B1)
    terms = (terms ^ terms >> 15) * np.uint32(0x85EBCA6B)
    prefix_sums = np.cumsum(terms, dtype=np.uint32) - terms
    return prefix_sums - np.repeat(prefix_sums[starts], lengths)


def extract_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed context of every byte and the per-text offsets.

    Texts are normalised: A-Z is lower-cased, one space follows each word, and an end marker is added.
    """
    words = Words(texts, LOWER_CASE)
    offsets = words.edges[words.firsts]
    data = np.insert(words.data, offsets[1:], _END_OF_TEXT)
    padded = np.pad(data, (_HISTORY_BYTES, 8))
    contexts = np.ndarray(len(data), "<u8", padded, strides=(1,)) & (
        (1 << _WORD_SHIFT) - 1
    )
    contexts.view(np.uint32)[1::2] |= _word_prefix_hashes(data) & 0xFFFFFF00

    offsets = offsets + np.arange(len(offsets))
    text_indices, leading_indices = expand_ranges(
        offsets[:-1], np.minimum(offsets[:-1] + _HISTORY_BYTES, offsets[1:])
    )
    bits_to_clear = (
        8 * (_HISTORY_BYTES - leading_indices + offsets[text_indices])
    ).astype(np.uint64)
    contexts[leading_indices] = (
        contexts[leading_indices] >> bits_to_clear << bits_to_clear
    )
    return contexts.view(np.int64), offsets


def hash_contexts(contexts: np.ndarray) -> np.ndarray:
    """Return an invertible hash of each context, with well-mixed high bits."""
    return contexts.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)


def _partial_counts(batches: Batches, ranges: int) -> Batches:
    """Count context hashes within a task, emitting one row of arrays per hash range on each flush.

    Using arrays avoids the overhead of one Spark row per context per task.
    """
    range_starts = np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)

    def count_hashes(hashes: np.ndarray) -> pa.RecordBatch:
        hashes.sort()
        run_boundaries = find_run_boundaries(hashes)
        hashes, counts = hashes[run_boundaries[:-1]], np.diff(run_boundaries)
        offsets = np.append(np.searchsorted(hashes, range_starts), len(hashes))
        list_arrays = [
            to_list_array(values, offsets) for values in (hashes.view(np.int64), counts)
        ]
        rows = pa.record_batch(
            [np.arange(ranges), *list_arrays], ["range", "codes", "counts"]
        )
        return rows.filter(np.diff(offsets) > 0)

    buffer = np.empty(_HELD_SITUATIONS, np.uint64)
    num_buffered = 0
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            hashes = hash_contexts(extract_contexts(texts)[0])
            while len(hashes):
                chunk, hashes = np.split(hashes, [len(buffer) - num_buffered])
                buffer[num_buffered : num_buffered + len(chunk)] = chunk
                num_buffered += len(chunk)
                if num_buffered == len(buffer):
                    yield count_hashes(buffer)
                    num_buffered = 0
    if num_buffered:
        yield count_hashes(buffer[:num_buffered])


def _merge_partial_counts(batches: Batches) -> Batches:
    """Merge partial counts sorted by range, buffering only the last range of each batch.

    Contexts are emitted in hash order, which is deterministic yet random enough for online learning.
    """

    def to_output_batch(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        contexts = hashes * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**64))
        return pa.record_batch({"item": contexts.view(np.int64), "count": counts})

    hashes, counts, pending_range = np.empty(0, np.uint64), np.empty(0, np.int64), -1
    for batch in batches:
        range_ids = batch["range"].to_numpy()[batch["codes"].value_parent_indices()]
        range_ids = np.concatenate([np.full(len(hashes), pending_range), range_ids])
        hashes = np.concatenate(
            [hashes, batch["codes"].flatten().to_numpy().view(np.uint64)]
        )
        counts = np.concatenate([counts, batch["counts"].flatten()])
        order = np.argsort(hashes, kind="stable")
        run_starts = find_run_boundaries(hashes[order])[:-1]
        hashes, counts = hashes[order[run_starts]], np.add.reduceat(
            counts[order], run_starts
        )
        pending_range = range_ids[-1]
        num_complete = np.searchsorted(range_ids[run_starts], pending_range)
        yield to_output_batch(hashes[:num_complete], counts[:num_complete])
        hashes, counts = hashes[num_complete:], counts[num_complete:]
    yield to_output_batch(hashes, counts)


def count_byte_contexts(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each distinct byte context (``item``) and its ``count``."""
    count_partition = partial(
        _partial_counts, ranges=_RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    )
    schema = "range bigint, codes array<bigint>, counts array<bigint>"
    range_counts = spread(
        map_batches(docs.select("text"), count_partition, schema), "range"
    )
    range_counts = range_counts.sortWithinPartitions("range")
    return materialize(
        map_batches(range_counts, _merge_partial_counts, "item bigint, count bigint"),
        "situations",
    )
