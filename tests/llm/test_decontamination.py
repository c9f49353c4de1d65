"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from plantlake.llm import decontamination
from plantlake.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    SimilarityConfig,
    drop_contaminated,
    with_overlaps,
)
from plantlake.llm.jobs import benchmark_leaks
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    get_physical_plan,
    generate_text,
    stored,
)

BENCHMARK_ITEMS = [
    (n, generate_text(100 + n, size)) for n, size in enumerate([5, 14, 30, 30, 59, 120])
]
EDGE_CASE_ITEMS = [(50, None), (51, ""), (52, "One"), BENCHMARK_ITEMS[1]]


def make_shingles(text: str | None, length: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return list(zip(*(words[offset:] for offset in range(length))))


def reference_overlaps(text: str | None, items: list[tuple]) -> list[tuple]:
    doc_freq = Counter(
        shingle for _, item in items for shingle in set(make_shingles(item))
    )

    def sum_weights(bag: Counter) -> int:
        return sum(
            n * math.ceil(64 / (1 + math.log2(doc_freq[s] or 1)))
            for s, n in bag.items()
        )

    overlaps = []
    for item_id, item in items:
        length = min(len(make_shingles(item, 1)), 5)
        shingles, bag = make_shingles(text, length), Counter(
            make_shingles(item, length)
        )
        size = bag.total()
        windows = (
            Counter(shingles[i : i + size])
            for i in range(max(len(shingles) - size, 0) + 1)
        )
        similarity = max(
            sum_weights(window & bag) / sum_weights(window | bag) for window in windows
        )
        overlaps += [(item_id, similarity)] if similarity >= 0.8 else []
    return overlaps


def collect_matched_items(df) -> dict[int, list[int]]:
    return {
        row[0]: [overlap["item_id"] for overlap in row[-1]]
        for row in collect_rows(df)
        if row[-1]
    }


@pytest.mark.parametrize(("entries", "radius"), [(1, 0), (3, 18), (300, 3), (5000, 18)])
def test_hamming_index_returns_all_fingerprints_within_radius(entries, radius):
    rng = np.random.default_rng(entries)
    fingerprints = rng.integers(2**64, size=entries, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[:n]) for n in [*range(24)] * 9
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    expected = [(*pair, distances[*pair]) for pair in np.argwhere(distances <= radius)]
    batches = HammingIndex(fingerprints, radius).within_radius(probes)
    assert [match for batch in batches for match in zip(*batch)] == expected


def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(1)
    items = [*BENCHMARK_ITEMS, (6, f"{BENCHMARK_ITEMS[2][1]} {generate_text(7, 6)}")]
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(60):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        padding = [
            generate_text(doc_id + offset, rng.choice([0, 25]))
            for offset in (1000, 2000)
        ]
        rows.append((doc_id, " ".join([padding[0], *words, padding[1]])))
    benchmark_df = make_df(spark, items + EDGE_CASE_ITEMS, "benchmark")
    result = collect_rows(with_overlaps(make_df(spark, rows), benchmark_df))
    actual = [(row[0], o["item_id"], o["similarity"]) for row in result for o in row[2]]
    nonempty_items = [*items, EDGE_CASE_ITEMS[2]]
    expected = [
        (doc_id, *o)
        for doc_id, text in rows
        for o in reference_overlaps(text, nonempty_items)
    ]
    assert_same_rows(actual, expected)
    assert (
        len(result) == len(rows)
        and sum(similarity < 1 for *_, similarity in actual) > 5
    )


def test_detects_overlap_regardless_of_case_punctuation_and_length(spark):
    item = "Die Straße führt über den Fluß, sagt l’élève; wer weiß wohin?"
    variant = item.upper().replace("’", "'").replace(" ", " |\n")
    docs_df = make_df(
        spark,
        [(1, f"{generate_text(1, 300_000)} {variant}"), (2, generate_text(2, 50))],
    )
    result_df = with_overlaps(docs_df, make_df(spark, [(8, item)], "benchmark"))
    overlap = {
        "item_id": 8,
        "start": 300_000,
        "end": 300_012,
        "bits": 0,
        "similarity": 1.0,
    }
    assert_same_rows(result_df.select("doc_id", "overlaps"), [(1, [overlap]), (2, [])])


def test_detects_short_items_and_items_without_spaces():
    items = [
        *BENCHMARK_ITEMS,
        (10, "Who wrote Hamlet?"),
        (11, "长江是中国最长的河流吗？"),
        (12, "Define entropy"),
    ]
    cases = {
        "So, WHO wrote Hamlet: who wrote Hamlet": [(10, 1, 4)],
        "他问长江是中国最长的河流吗我不知道": [(11, 2, 13)],
        "define entropy": [(12, 0, 2)],
        "Who wrote Macbeth? Who wrote": [],
        "Hamlet": [],
    }
    overlaps = BenchmarkIndex(items, SimilarityConfig()).overlaps(
        pa.array(list(cases), pa.large_string())
    )
    spans = [
        [(o["item_id"], o["start"], o["end"]) for o in row]
        for row in overlaps.to_pylist()
    ]
    assert spans == list(cases.values())


def test_repeated_leak_is_verified_once_per_document():
    item_id, item = BENCHMARK_ITEMS[4]
    texts = [f"{generate_text(1, 20)} {item} {generate_text(2, 20)}"] * 50 + [
        " ".join([item] * 2000)
    ]
    index = BenchmarkIndex(BENCHMARK_ITEMS, SimilarityConfig())
    shingles_cls = decontamination._Shingles
    with patch.object(
        shingles_cls, "bag", autospec=True, side_effect=shingles_cls.bag
    ) as bag_spy:
        overlaps = index.overlaps(pa.array(texts, pa.large_string())).to_pylist()
    actual = [
        [(o["item_id"], o["start"], o["similarity"]) for o in row] for row in overlaps
    ]
    assert actual == [[(item_id, 20, 1.0)]] * 50 + [[(item_id, 0, 1.0)]]
    assert bag_spy.call_count == 2 * len(texts)


@pytest.mark.parametrize("seed", range(4))
def test_distinguishes_items_sharing_most_shingles(seed):
    rng = random.Random(seed)
    sizes = [9, 9, 14, 14, 14, 30, 30]
    items = [
        (n, " ".join(rng.choices("ab", [5, 1], k=size))) for n, size in enumerate(sizes)
    ]
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randint(1, 90))) for _ in range(40)
    ]
    index = BenchmarkIndex(items, SimilarityConfig(radius=32))
    overlaps = index.overlaps(pa.array(texts, pa.large_string())).to_pylist()
    similarities = [
        sorted((o["item_id"], o["similarity"]) for o in row) for row in overlaps
    ]
    assert similarities == [reference_overlaps(text, items) for text in texts] and any(
        similarities
    )


def test_searches_all_benchmark_shards(spark):
    docs_df = make_df(
        spark,
        [
            (1, " and ".join(text for _, text in BENCHMARK_ITEMS)),
            (2, generate_text(2, 80)),
        ],
    )
    benchmark_df = make_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS, "benchmark")
    assert collect_matched_items(
        with_overlaps(docs_df, benchmark_df, shard_chars=300)
    ) == {1: [0, 1, 2, 3, 4, 5]}


def test_shards_use_global_shingle_weights(spark):
    template = generate_text(300, 14)
    suffix = generate_text(301, 50)
    items = [
        (0, f"{template} {suffix}"),
        *((n, f"{template} {generate_text(n, 9)}") for n in range(1, 60)),
    ]
    rows = [(1, f"{generate_text(302, 30)} {template.split(maxsplit=6)[-1]} {suffix}")]
    docs_df = make_df(spark, rows)
    benchmark_df = make_df(spark, items, "benchmark")
    unsharded = collect_rows(with_overlaps(docs_df, benchmark_df))
    actual = [
        (overlap["item_id"], overlap["similarity"]) for overlap in unsharded[0][2]
    ]
    assert actual == reference_overlaps(rows[0][1], items) != []
    assert (
        collect_rows(with_overlaps(docs_df, benchmark_df, shard_chars=2500))
        == unsharded
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = make_df(
        spark,
        [(1, BENCHMARK_ITEMS[2][1]), *EDGE_CASE_DOCUMENTS],
        clashing="overlaps item_id",
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(None, BENCHMARK_ITEMS[2][1])], "benchmark")
    )
    assert_same_rows(clean_df, [(*row, "mine", "mine") for row in EDGE_CASE_DOCUMENTS])
    for items in ([], EDGE_CASE_ITEMS[:2], [(53, "?!")]):
        assert (
            drop_contaminated(docs_df, make_df(spark, items, "benchmark")).count()
            == docs_df.count()
        )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, EDGE_CASE_ITEMS[:3], "benchmark")
    )
    assert_same_rows(
        clean_df, [row for row in collect_rows(docs_df) if row[1] != "One"]
    )


def test_detects_sample_leaks_without_shuffle(spark, learning_dir):
    items = stored(learning_dir, "benchmark")
    leaks_df = benchmark_leaks(spark, learning_dir)
    expected = {
        doc_id: [
            item_id for item_id, item in items if item in text or item.upper() in text
        ]
        for doc_id, text in stored(learning_dir, "documents")
    }
    assert (
        collect_matched_items(leaks_df)
        == {doc_id: ids for doc_id, ids in expected.items() if ids}
        != {}
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
