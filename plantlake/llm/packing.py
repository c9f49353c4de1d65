"""Best-fit-decreasing packing of documents into training sequences.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): pieces are processed
longest first, and a segment tree over remaining capacities finds the best-fitting open sequence
for each. Placement depends only on length, so one plan is computed for the whole corpus from a
length histogram, handling equal-length pieces in bulk. Each piece's position is then derived from
its rank among pieces of the same length. The result matches a single sequential pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import expand_ranges, lengths_to_offsets
from plantlake.llm.encoding import (
    ID_BYTES,
    EncodedBatch,
    broadcast_tokenizer,
    encoder_for,
)
from plantlake.llm.tasks import Batches, map_batches
from plantlake.llm.texts import iter_text_chunks, from_utf8_buffers
from plantlake.operators.running import running_sum
from plantlake.session import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity.

    A segment tree has one leaf per capacity value. Each node stores the largest remaining capacity
    of any sequence in its subtree, so the best fit is found in one root-to-leaf traversal.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequences)``, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences


class Placement(NamedTuple):
    """An assignment of equal-length pieces ranked in ``[first_rank, end_rank)`` to consecutive
    sequences from ``first_sequence``, with ``each`` per sequence, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``length_counts[length]`` pieces of each length.

    Each length splits off at most two sequence ranges, so the bound on the number of placements
    depends only on ``capacity``, not on the number of pieces.
    """
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(next_id, next_id + remaining),
            )
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(free_space // length, remaining)
            used = sequences[: remaining // per_sequence]
            open_sequences.add(free_space - per_sequence * length, used)
            if best_fit:
                open_sequences.add(free_space, sequences[len(used) :])
            else:
                next_id = used.stop
            end_rank = rank + per_sequence * len(used)
            yield Placement(
                length, rank, end_rank, used.start, per_sequence, capacity - free_space
            )
            rank = end_rank


def _split_encoded_batch(
    doc_ids: pa.Array, encoded: EncodedBatch, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.id_offsets[encoded.firsts]
    ids = np.insert(encoded.ids, doc_offsets[1:], eos_id)
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": from_utf8_buffers(ids, lengths_to_offsets(lengths) * ID_BYTES).cast(
                pa.binary()
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (32-bit little-endian). Only a document's first piece can be shorter than
    ``capacity``. Null or empty text yields just the EOS token. Rows with null or duplicate ids are
    processed normally, extra columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                yield _split_encoded_batch(
                    batch["doc_id"][rows], encoder.encode(texts), capacity, eos_id
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), tokenize_batches, schema
    )


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all others are preserved. Equal-length pieces are ordered by ``doc_id``
    and ``piece``, nulls first, and duplicates are placed separately. Only the required columns go
    through ranking, so the rest, such as token ids, are materialized once and shuffled once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    materialized = materialize(
        keyed.withColumn("tie", F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )

    plan = np.array(list(best_fit_decreasing(length_counts, capacity)), np.int64)
    plan = pa.table(
        list(plan.reshape(-1, len(Placement._fields)).T), list(Placement._fields)
    )
    order_cols = ["doc_id", "piece", "tie"]
    ranked = running_sum(
        materialized.drop("row"), ["length"], order_cols, "number", F.lit(1)
    )
    relative_rank = F.col("number") - 1 - F.col("first_rank")
    assignments = (
        ranked.join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter((relative_rank >= 0) & (F.col("number") <= F.col("end_rank")))
        .withColumn("place", relative_rank)
        .select(
            "tie",
            F.expr("first_sequence + place div each").alias("sequence_id"),
            F.expr("first_offset + place % each * length").alias("offset"),
        )
    )
    return materialized.join(assignments, "tie").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
