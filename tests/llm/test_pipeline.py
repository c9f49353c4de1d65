"""Tests for pipeline stages on targeted and edge-case rows, and for all jobs on empty input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantlake.llm import jobs
from plantlake.llm.packing import EOS_TOKEN_ID
from plantlake.session import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    generate_text,
    stored,
)
from tests.llm.tokens import reference_token_ids

JOBS = [
    jobs.url_verdicts,
    jobs.benchmark_leaks,
    jobs.repeated_passages,
    jobs.packed_documents,
    jobs.quality_scores,
    jobs.personal_data,
    jobs.embedding_neighbours,
    jobs.language_model_scores,
    jobs.tokens_after_masking,
    jobs.near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_filters_or_masks_expected_documents(spark, learning_dir):
    good_ids = {
        doc_id for doc_id, quality, _ in stored(learning_dir, "labels") if quality
    }
    items = [text for _, text in stored(learning_dir, "benchmark")]
    texts = [
        text
        for doc_id, text in stored(learning_dir, "documents")
        if doc_id in good_ids
        and len(text) > 4000
        and not any(s in text for s in [*items, *"0123456"])
    ]
    cases = {
        1: texts[0],
        2: texts[0],
        3: texts[0] + " more",
        4: texts[1].upper().replace(" ", "!! "),
        5: f"{texts[2]} {items[0]}",
        # Synthetic email address.
        6: f"{texts[3]} jo@example.org",
    }
    docs_df = make_df(spark, cases.items()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, learning_dir), name)
        ids_per_stage.append(sorted(row[0] for row in collect_rows(docs_df)))
    assert ids_per_stage == [[1, 2, 3, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    expected = {1: texts[0], 6: f"{texts[3]} [EMAIL]"}
    assert_same_rows(
        docs_df, [(doc_id, text, len(text)) for doc_id, text in expected.items()]
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, learning_dir)
    token_counts = [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in expected.items()
    ]
    assert_same_rows(packed_df.groupBy("doc_id").sum("length"), token_counts)


@pytest.mark.parametrize(("number", "rows"), [(0, 11), (1, 7), (2, 11), (3, 11)])
def test_stages_pass_through_edge_case_rows_and_extra_columns(
    spark, tmp_path, number, rows
):
    data_dir = write_corpus(tmp_path, benchmark=[(1, "an item that no row holds")])
    docs_df = make_df(
        spark, EDGE_CASE_DOCUMENTS, clashing="score Key overlaps masked spans a.b"
    )
    result_df = corpus_pipeline.STAGES[number][1](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    actual = collect_rows(result_df)
    assert len(actual) == rows and set(actual) <= set(collect_rows(docs_df))


def test_full_pipeline_packs_most_sample_documents(spark, sample_dir):
    packed_ids = {
        row[0] for row in collect_rows(corpus_pipeline.run(spark, sample_dir))
    }
    texts = [
        text for doc_id, text in stored(sample_dir, "documents") if doc_id in packed_ids
    ]
    assert len(set(texts)) == len(texts) > 0.7 * len(stored(sample_dir, "documents"))


def test_sequences_contain_token_ids_of_filtered_and_masked_texts(spark, tmp_path):
    # Synthetic email address.
    texts = [
        generate_text(1, 90),
        generate_text(1, 90),
        "write to jo@example.org",
        generate_text(2, 30),
    ]
    data_dir = write_corpus(
        tmp_path, documents=enumerate(texts), benchmark=[(1, texts[3])]
    )
    first, second = (
        [*reference_token_ids(text), EOS_TOKEN_ID]
        for text in (texts[0], "write to [EMAIL]")
    )
    expected = 0, np.array(first + second, "<u4").tobytes(), [0, 2], [0, len(first)]
    assert collect_rows(corpus_pipeline.training_sequences(spark, data_dir)) == [
        expected
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
