"""Tests for encoding against the tokenizer and packing against naive best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plantlake.llm.encoding import DEFAULT_TOKENIZER, Encoder
from plantlake.llm.jobs import packed_documents
from plantlake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    generate_text,
    stored,
)
from tests.llm.tokens import generate_edge_case_text, reference_token_ids


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted sequence lengths, asserting that chunks and sequence ids are contiguous."""
    loads: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_pre_token_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(3)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [generate_edge_case_text(rng, rng.randrange(12)) for _ in range(5000)]
    encoded = Encoder(tokenizer_json).encode(pa.array(texts, pa.large_string()))
    for text, (start, end) in zip(texts, pairwise(encoded.id_offsets[encoded.firsts])):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoded.ids[start:end].tolist() == expected, repr(text)


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_batched_best_fit_matches_reference(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(sizes, k=rng.randint(1, 200))
        placements = [
            (
                run.first_sequence + n // run.each,
                run.first_offset + n % run.each * size,
                size,
            )
            for run in best_fit_decreasing(Counter(lengths), capacity)
            for n, size in enumerate([run.length] * (run.end_rank - run.first_rank))
        ]
        assert sorted(size for *_, size in placements) == sorted(lengths)
        assert get_sequence_lengths(placements) == reference_best_fit(lengths, capacity)


def test_packs_each_token_once_and_matches_best_fit(at_scale, sample_dir, tmp_path):
    boundary_rows = [(800 + extra, " the" * (1023 + extra)) for extra in (0, 1, 1024)]
    rows = [
        *stored(sample_dir, "documents"),
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        (700, generate_text(1, 100_000)),
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        offsets = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for chunk_index, (start, end) in enumerate(pairwise(offsets)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = collect_rows(
        packed_documents(at_scale, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows([row[:5] for row in packed], expected)
    sequence_lengths = get_sequence_lengths(
        [(row[5], row[6], row[3]) for row in packed]
    )
    assert sequence_lengths == reference_best_fit([row[3] for row in packed], 1024)


def test_sequences_unpack_to_original_token_ids(spark):
    docs_df = make_df(spark, EDGE_CASE_DOCUMENTS, clashing="length piece ids offset")
    sequences = collect_rows(
        assemble_sequences(pack(tokenize_and_split(docs_df, capacity=64), capacity=64))
    )
    unpacked = [
        (doc_id, ids.tolist())
        for _, packed, doc_ids, offsets in sequences
        for doc_id, ids in zip(
            doc_ids, np.split(np.frombuffer(packed, "<u4"), offsets[1:])
        )
    ]
    assert_same_rows(
        unpacked,
        [
            (doc_id, [*reference_token_ids(text), 2])
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack(tokenize_and_split(make_df(spark, EDGE_CASE_DOCUMENTS)), capacity=4)
