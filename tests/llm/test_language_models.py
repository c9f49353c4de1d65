"""Tests for unigram scores against the reference formula and context mixing on held-out data."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from plantlake.llm import context_counts, situations, unigram
from plantlake.llm.context_mixing import Mixer, MixingModel, fit_mixing_model
from plantlake.llm.jobs import language_model_scores
from plantlake.llm.situations import extract_contexts
from plantlake.llm.unigram import fit_unigram
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    generate_text,
    stored,
    split_words,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_unigram_scores(train_rows: list[tuple], rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text, True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    scored = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        score = math.fsum(math.log10((count + 0.1) / total) for count in token_counts)
        scored.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return scored


@pytest.fixture(scope="module")
def model(spark, learning_dir) -> MixingModel:
    return fit_mixing_model(make_df(spark, stored(learning_dir, "documents")[100:]))


def bits_per_byte(model: MixingModel, docs_df) -> float:
    costs = [row[1] for row in collect_rows(model.score(docs_df, "doc_id"))]
    return sum(cost["bits"] for cost in costs) / sum(cost["n_bytes"] for cost in costs)


def test_unigram_scores_match_reference(spark, sample_dir, tmp_path):
    rows = [
        *stored(sample_dir, "documents"),
        *EDGE_CASE_DOCUMENTS,
        (700, generate_text(1, 300_000)),
    ]
    scored = collect_rows(
        language_model_scores(spark, write_corpus(tmp_path, documents=rows))
    )
    train_rows = [row for row in rows if not is_held_out(row[0])]
    assert_same_rows(
        [(r[0], r[2], r[3], r[5]) for r in scored],
        reference_unigram_scores(train_rows, rows),
    )
    num_tokens = sum(len(split_words(text)) + 1 for _, text in train_rows)
    assert all((row[1], row[4]) == (is_held_out(row[0]), num_tokens) for row in scored)
    assert all(-math.inf < row[6] < 0 for row in scored)


def test_words_outside_broadcast_vocabulary_are_joined(at_scale, sample_dir):
    rows = [*stored(sample_dir, "documents")[:40], *EDGE_CASE_DOCUMENTS]
    docs_df = make_df(at_scale, rows, clashing="row item count tally")
    scored_df = fit_unigram(make_df(at_scale, rows[::2])).score(
        docs_df, "doc_id", common=5
    )
    assert_same_rows(scored_df, reference_unigram_scores(rows[::2], rows))


def test_frequent_long_word_is_broadcast_instead_of_joined(spark):
    url = f"https://example.org/{'legal/' * 20}"
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)} {url} {url}{doc_id}")
        for doc_id in range(30)
    ]
    docs_df = make_df(spark, rows)
    fitted = fit_unigram(docs_df)
    common = dict(collect_rows(fitted.common_words(5)))
    assert len(common) == 6 and common[f"{url} ".encode()] == len(rows)
    assert_same_rows(
        fitted.score(docs_df, "doc_id", common=5), reference_unigram_scores(rows, rows)
    )


def test_partial_counts_are_exact_with_small_buffers(monkeypatch):
    monkeypatch.setattr(unigram, "_HELD_BYTES", 900)
    monkeypatch.setattr(situations, "_HELD_SITUATIONS", 400)
    texts = ["\0 \0", *(generate_text(seed, 25) for seed in range(40)), "\0"]
    batches = [pa.record_batch({"text": [text]}) for text in texts]

    word_counts = Counter()
    for batch in unigram._partial_counts(batches):
        word_counts.update(dict(zip(*batch.to_pydict().values())))
    assert word_counts == Counter(
        f"{word} ".encode() for word in " ".join(texts).split()
    )

    partial_counts = pa.Table.from_batches(
        situations._partial_counts(batches, ranges=9)
    )
    totals = situations._merge_partial_counts(
        partial_counts.sort_by("range").to_batches(7)
    )
    actual = sorted(zip(*pa.Table.from_batches(totals).to_pydict().values()))
    contexts, _ = extract_contexts(pa.array(texts, pa.large_string()))
    assert actual == sorted(Counter(contexts.tolist()).items())


def test_next_byte_probabilities_sum_to_one(model):
    contexts = extract_contexts(pa.array(["The thing é"], pa.large_string()))[0]
    candidates = contexts[:, None] & ~(0xFF << 32) | np.arange(256) << 32
    for costs in model.costs(candidates.ravel()).reshape(candidates.shape):
        assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_contexts_are_unaffected_by_other_context_counts(spark):
    # Random letters produce many distinct contexts, none of which contains a digit.
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=9000)))
        for n in range(20)
    ]
    unseen = extract_contexts(pa.array(["31415926535897932384"], pa.large_string()))[0][
        1:-1
    ]
    assert fit_mixing_model(make_df(spark, rows), epochs=0).costs(unseen).tolist() == [
        8
    ] * len(unseen)


def test_broadcast_and_joined_context_scores_match_reference(at_scale, monkeypatch):
    def get_bit_contexts(text: str | None) -> list[tuple]:
        masks = [0xFF000000, 0xFFFF0000, 0xFFFFFF00, 0xFFFFFFFF, 0xFFFFFF00_FF000000]
        return [
            (
                ctx >> 39 - bit & 1,
                [(m, ctx & m, bit, (ctx >> 32 & 255) >> 8 - bit) for m in masks],
            )
            for ctx in extract_contexts(pa.array([text or ""], pa.large_string()))[
                0
            ].tolist()
            for bit in range(8)
        ]

    def compute_cost(bit: int, contexts: list[tuple]) -> float:
        inv_odds = (
            (counts[ctx, 1 - bit] + 0.25) / (counts[ctx, bit] + 0.25)
            for ctx in contexts
        )
        return math.log2(1 + math.prod(inv_odds) ** (1 / 5))

    monkeypatch.setattr(context_counts, "_SITUATIONS_PER_RANGE", 50)
    rows = [*((n, generate_text(n, 60)) for n in range(12)), *EDGE_CASE_DOCUMENTS[:5]]
    train_pairs = (pair for _, text in rows[::2] for pair in get_bit_contexts(text))
    counts = Counter((ctx, bit) for bit, contexts in train_pairs for ctx in contexts)
    fitted = fit_mixing_model(make_df(at_scale, rows[::2]), epochs=0)
    docs_df = make_df(at_scale, rows)
    assert fitted.predictors.ranges == math.ceil(fitted.situations.count() / 50)
    join_only, hybrid = (
        dict(collect_rows(fitted.score(docs_df, "doc_id", common=n))) for n in (0, 200)
    )
    assert join_only == hybrid
    expected = {
        doc_id: sum(compute_cost(*pair) for pair in get_bit_contexts(text))
        for doc_id, text in rows
    }
    assert {n: cost["bits"] for n, cost in join_only.items()} == pytest.approx(
        expected, rel=2e-3
    )


def test_mixing_model_outperforms_baselines_on_held_out_text(
    spark, model, learning_dir
):
    rows = stored(learning_dir, "documents")
    train_texts = {text for _, text in rows[100:]}
    test_rows = [row for row in rows[:100] if row[1] not in train_texts]
    cost = bits_per_byte(model, make_df(spark, test_rows))
    text_bytes = " ".join(
        word for _, text in test_rows for word in split_words(text, True)
    ).encode()
    assert cost < 0.8 * 8 * len(zlib.compress(text_bytes, 9)) / len(text_bytes)
    assert cost < bits_per_byte(
        replace(model, mixer=Mixer()), make_df(spark, test_rows)
    )
    # Negative control: the same characters in random order.
    shuffled = [
        (n, "".join(random.Random(n).sample(text, len(text)))) for n, text in test_rows
    ]
    assert bits_per_byte(model, make_df(spark, shuffled)) > 2 * cost


def test_trained_mixer_outperforms_uniform_weights(spark):
    """For long words over a two-letter alphabet, only the word prefix predicts the next byte."""
    rng = random.Random(0)
    words = ["".join(rng.choices("ab", k=16)) for _ in range(300)]
    rows = [(doc_id, " ".join(rng.choices(words, k=300))) for doc_id in range(40)]
    fitted = fit_mixing_model(make_df(spark, rows[5:]))
    test_df = make_df(spark, rows[:5])
    uniform = replace(fitted, mixer=Mixer())
    assert bits_per_byte(fitted, test_df) < 0.95 * bits_per_byte(uniform, test_df)


def test_score_is_independent_of_row_position(spark, model):
    texts = ["To be", "x", "to\n\tBE ", None, "to be", "", generate_text(1, 9)]
    docs_df = make_df(spark, enumerate(texts)).coalesce(1)
    costs = dict(collect_rows(model.score(docs_df, "doc_id")))
    assert costs[0] == costs[2] == costs[4] and costs[3] == costs[5]
    assert (costs[0]["n_bytes"], costs[3]["n_bytes"]) == (7, 1)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    doc_id = next(filter(is_held_out, range(100)))
    scored_df = language_model_scores(
        spark, write_corpus(tmp_path, documents=[(doc_id, "abc")])
    )
    assert_same_rows(
        scored_df, [(doc_id, True, 2, 0, 0, 0.0, -40 * math.log10(2), 8.0)]
    )
