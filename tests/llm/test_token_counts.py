"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plantlake.llm.jobs import tokens_after_masking
from plantlake.llm.token_counts import count_tokens
from plantlake.session import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus, make_df, generate_text
from tests.llm.tokens import generate_edge_case_text, reference_token_ids

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)


def test_stored_token_trees_give_exact_counts_after_repeated_edits(spark):
    rng = random.Random(5)
    texts = {
        n: generate_edge_case_text(rng, rng.choice([0, 3, 200, 900]))
        for n in range(150)
    }
    docs_df = count_tokens(make_df(spark, texts.items()))
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            offsets = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 12)))
            spans = zip(offsets, [*offsets[1:], len(text)])
            edits[doc_id] = [
                (
                    start,
                    min(end, start + rng.choice([0, 1, 2, 400])),
                    generate_edge_case_text(rng, size),
                )
                for (start, end), size in zip(spans, rng.choices([0, 1, 2, 90], k=12))
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        joined_df = docs_df.drop("edits").join(
            spark.createDataFrame(edits.items(), EDITS_SCHEMA), "doc_id"
        )
        docs_df = materialize(
            count_tokens(joined_df, F.col("edits"), F.col("token_tree")), "edited"
        )
        expected = [
            (doc_id, text, len(reference_token_ids(text)))
            for doc_id, text in texts.items()
        ]
        assert_same_rows(docs_df.select("doc_id", "text", "n_tokens"), expected)


def test_long_text_is_reencoded_only_around_edits(spark, tmp_path):
    # The email address is synthetic.
    text = (
        f"{generate_text(1, 100_000)} someone@example.org {generate_text(2, 100_000)}"
    )
    corpus_dir = write_corpus(tmp_path, documents=[(1, text), *EDGE_CASE_DOCUMENTS])
    actual = collect_rows(tokens_after_masking(spark, corpus_dir))
    masked = text.replace("someone@example.org", "[EMAIL]")
    unchanged = [
        (doc_id, *[len(reference_token_ids(text))] * 2)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (1, len(reference_token_ids(text)), len(reference_token_ids(masked))),
        *unchanged,
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert 0 < sum(row[3] for row in actual) < 600


def test_invalid_edits_are_clamped_or_ignored(spark):
    edits = {
        1: [(6, 99, "!"), (-5, 2, None), (1, 4, "X"), None, (None, 3, "never")],
        2: [(7, 3, "new text")],
        3: None,
    }
    docs_df = make_df(
        spark, [(1, "abcdefgh"), (2, None), (3, None)], clashing="outcome n_tokens"
    )
    result_df = count_tokens(
        docs_df.join(spark.createDataFrame(edits.items(), EDITS_SCHEMA), "doc_id"),
        F.col("edits"),
    )
    expected = [
        (text, len(reference_token_ids(text)), "mine")
        for text in ("Xef!", "new text", None)
    ]
    assert_same_rows(result_df.select("text", "n_tokens", "outcome"), expected)


def test_rejects_stale_token_tree(spark):
    stale_df = count_tokens(make_df(spark, [(1, "one text")])).withColumn(
        "text", F.lit("another one")
    )
    with pytest.raises(Exception, match="has changed since"):
        count_tokens(
            stale_df, F.expr("array(struct(0, 1, 'x'))"), F.col("token_tree")
        ).collect()
