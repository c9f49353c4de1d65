"""Test SimHash deduplication against a brute-force pairwise reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from plantlake.llm.jobs import near_duplicates
from plantlake.llm.simhash import (
    _find_spanning_edges,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.comparing import (
    assert_same_rows,
    reference_connected_components,
    collect_rows,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    write_corpus,
    make_df,
    generate_text,
    stored,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], radius: int) -> dict[int, int]:
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    close_pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius)
    )
    return reference_connected_components(
        (fingerprints[i], fingerprints[j]) for i, j in close_pairs
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints around a few centres, with many pairs near the Hamming thresholds."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.choice([1, 3, 4, 5, 5, 8]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted({value - 2**63 for value in fingerprints})


def test_groups_match_pairwise_reference(at_scale, sample_dir, tmp_path):
    long_text = generate_text(1, 200_000)
    rows = [
        *stored(sample_dir, "documents"),
        *EDGE_CASE_DOCUMENTS,
        (700, long_text),
        (701, long_text + " more"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 4)
    group_doc_ids = [
        (groups[fp], row[0])
        for row, fp in zip(rows, fingerprints)
        if row[0] is not None
    ]
    min_doc_ids = dict(sorted(group_doc_ids, reverse=True))
    expected = [
        (row[0], f"{fp:016x}", min_doc_ids.get(groups[fp]))
        for row, fp in zip(rows, fingerprints)
    ]
    assert_same_rows(
        near_duplicates(at_scale, write_corpus(tmp_path, documents=rows)), expected
    )
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_spanning_edges_connect_fingerprints_within_radius_and_bucket(radius):
    fingerprints = generate_clustered_fingerprints(400)
    buckets = [0] * 1 + [1] * 63 + [2] * 64 + [3] * (len(fingerprints) - 128)
    edges = _find_spanning_edges(
        pa.record_batch({"bucket": buckets, "fingerprint": fingerprints}), radius
    )
    actual = reference_connected_components(
        [*zip(fingerprints, fingerprints), *zip(*edges.to_pydict().values())]
    )
    expected = {}
    for bucket in range(4):
        expected |= reference_groups(
            [fp for fp, fp_bucket in zip(fingerprints, buckets) if fp_bucket == bucket],
            radius,
        )
    assert actual == expected


def test_splitting_oversized_buckets_preserves_components(at_scale):
    fingerprints = generate_clustered_fingerprints(600)
    df = at_scale.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_rows(link_fingerprints(df, bucket_rows=16))
    assert reference_connected_components(
        [*zip(fingerprints, fingerprints), *edges]
    ) == reference_groups(fingerprints, 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [(doc_id, generate_text(2, 400)) for doc_id in (5, 3, 3, None)]
    docs_df = make_df(
        spark,
        [*duplicates, *EDGE_CASE_DOCUMENTS],
        clashing="key _key fingerprint component",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [3, 9001, 9004, 9005, 9006, 9006, None, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )
