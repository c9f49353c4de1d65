"""Tests for the quality classifier, including its accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np

from plantlake.llm.jobs import quality_scores
from plantlake.llm.quality import (
    NUM_FEATURES,
    MlpClassifier,
    fit_quality,
    learn_word_vectors,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    generate_text,
    stored,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_accuracy_on_held_out_documents(spark, learning_dir):
    scored = {row[0]: row for row in collect_rows(quality_scores(spark, learning_dir))}
    assert len(scored) == len(stored(learning_dir, "documents"))
    for doc_id, held_out, score, predicted in scored.values():
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.3,
        ) and 0 <= score <= 1
    labels = [row[:2] for row in stored(learning_dir, "labels") if is_held_out(row[0])]
    assert np.mean([scored[doc_id][3] == label for doc_id, label in labels]) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped = [
        (n, quality ^ is_held_out(n), 0)
        for n, quality, _ in stored(sample_dir, "labels")
    ]
    data_dir = write_corpus(
        tmp_path, documents=stored(sample_dir, "documents"), labels=flipped
    )
    assert_same_rows(
        quality_scores(spark, data_dir), collect_rows(quality_scores(spark, sample_dir))
    )


def test_word_vectors_use_cooccurrence_within_documents(spark):
    rows = [(1, "red cat sleeps"), (2, "red dog sleeps"), (3, "alone"), (4, None)]
    vectors = learn_word_vectors(make_df(spark, rows))
    assert np.array_equal(vectors, learn_word_vectors(make_df(spark, rows).coalesce(1)))
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 3)


def test_temperature_scaling_calibrates_overfitted_model():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, NUM_FEATURES))
    labels = (rng.random(3000) < np.where(features[:, 0] > 0, 0.8, 0.2)).astype(float)
    model = MlpClassifier(features[:1000], labels[:1000])
    calibrated_brier = np.mean(
        (model.probabilities(features[1000:]) - labels[1000:]) ** 2
    )
    assert model.temperature > 1
    model.temperature = 1
    assert calibrated_brier < np.mean(
        (model.probabilities(features[1000:]) - labels[1000:]) ** 2
    )


def test_edge_case_rows_are_scored_on_full_text(spark):
    low_quality = {
        n: generate_text(n, 80).upper().replace(" ", "!! ") for n in range(40)
    }
    high_quality = {n: generate_text(n, 80) for n in range(40, 80)}
    long_rows = [
        (700, generate_text(1, 20_000)),
        (701, generate_text(1, 20_000) + low_quality[0] * 2000),
    ]
    rows = [
        *low_quality.items(),
        *high_quality.items(),
        *EDGE_CASE_DOCUMENTS,
        *long_rows,
    ]
    docs_df = make_df(spark, rows, clashing="quality label features draw")
    edge_case_labels = [
        (None, 1, 0),
        (3, None, 0),
        (9006, 0, 0),
        (9006, 1, 0),
        (555, 7, 0),
    ]
    labels_df = make_df(
        spark,
        [(n, int(n in high_quality), 0) for n in range(80)] + edge_case_labels,
        "labels",
    )
    score_col = fit_quality(docs_df, labels_df, max_examples=70).score("text")
    scores = dict(collect_rows(docs_df.select("doc_id", score_col)))
    assert scores[9001] == scores[9002] == scores[9003]
    assert scores[701] < 0.3 < scores[700]
    assert (
        max(scores[n] for n in low_quality) < 0.3 < min(scores[n] for n in high_quality)
    )


def test_scores_default_to_half_without_labels(spark, tmp_path):
    scored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS)
    )
    assert collect_rows(scored_df.select("score", "predicted")) == [(0.5, 1)] * len(
        EDGE_CASE_DOCUMENTS
    )
