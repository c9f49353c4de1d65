"""Test sparse suffix array deduplication against a brute-force count of all word windows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from xxhash import xxh64_intdigest

from plantlake.llm.jobs import repeated_passages
from plantlake.llm.suffix_dedup import remove_duplicate_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    get_physical_plan,
    generate_text,
    stored,
    split_words,
)


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        {"start": run[0][1], "end": run[-1][1] + 1}
        for run in (list(r) for _, r in runs)
    ]


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            xxh64_intdigest(row[1] or "", 42) ^ (1 << 63),
        )

    def get_windows(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        ]

    counts = Counter(window for _, text in set(rows) for window in get_windows(text))
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        repeated, removed = set(), set()
        for pos, window in enumerate(get_windows(text)):
            repeated.update(range(pos, pos + length) if counts[window] > 1 else ())
            removed.update(range(pos, pos + length) if window in seen else ())
            seen.add(window)
        indent, *words = re.split(r"(?a)(?<!\S)(?=\S)", text or "")
        deduplicated = text and indent + "".join(
            w for pos, w in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            deduplicated,
            positions_to_spans(repeated),
            positions_to_spans(removed),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    ("length", "part_rows"), [(12, 4096), (12, 20), (3, 50), (1, 900)]
)
def test_repeated_windows_match_reference_on_small_vocabulary(
    at_scale, length, part_rows
):
    rng = random.Random(length)
    rows = [
        (
            doc_id,
            "".join(
                rng.choice("ab") + rng.choice([" ", "\n", "  "]) for _ in range(n_words)
            ),
        )
        for doc_id, n_words in enumerate(rng.choices(range(90), k=60))
    ]
    rows += [
        (None, rows[7][1]),
        (3, rows[8][1]),
        rows[9],
        (77, "a " * 200),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_df(at_scale, rows, clashing="key spans n_words cut")
    assert_same_rows(
        remove_duplicate_passages(docs_df, length, part_rows),
        reference_suffix_dedup(rows, length),
    )


def test_removes_only_duplicate_passages_of_at_least_fifty_words(
    spark, sample_dir, tmp_path
):
    passage_50 = generate_text(1, 50)
    passage_49 = generate_text(2, 49)
    overlapping_docs = [
        (700 + n, f"a{n} {passage_50} b{n} {passage_49} c{n}") for n in range(3)
    ]
    long_docs = [
        (710, f"{generate_text(3, 150_000)} {passage_50}"),
        (711, "again " * 20_000),
    ]
    rows = [*stored(sample_dir, "documents"), *overlapping_docs, *long_docs]
    result = repeated_passages(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    columns = result.select(
        ["doc_id", "n_words", "text", "repeated", "removed"]
    ).to_pydict()
    assert_same_rows(zip(*columns.values()), reference_suffix_dedup(rows, 50))
    rows_by_id = {row["doc_id"]: row for row in result.to_pylist()}
    counts = [
        (rows_by_id[n]["repeated_words"], rows_by_id[n]["removed_words"])
        for n in (700, 701, 710)
    ]
    assert counts == [(50, 0), (50, 50), (50, 50)]


def test_full_texts_are_shuffled_once(at_scale):
    result_df = remove_duplicate_passages(
        make_df(at_scale, [(n, f"{n} {generate_text(1, 60)}") for n in range(3)])
    )
    assert sorted(len(row["removed"]) for row in result_df.collect()) == [0, 1, 1]
    plan = get_physical_plan(result_df).split("Initial Plan")[0]
    assert (
        re.search("ReusedExchange .*text", plan)
        and "hashpartitioning(cast(key" not in plan
    )
