"""Detect exact and near-duplicate benchmark items inside documents.

A sliding window of each item's length scans the document. Window SimHash fingerprints are looked up
with multi-index hashing (Norouzi et al., 2012), which returns every item within a Hamming radius.
Candidates are verified by exact weighted Jaccard similarity of word shingles. Shingles shared by
many items are downweighted, so question template boilerplate is not flagged as contamination.

A window is fingerprinted only if enough of its weight comes from shingles in items of its size, and
verified only if it could improve on the current best match. Neither pruning step affects results,
and both keep the search cheap even when a third of the documents duplicate one leaked item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import (
    unpack_bits,
    expand_ranges,
    pack_bits,
    lengths_to_offsets,
)
from plantlake.llm.documents import unique_column_name
from plantlake.llm.tasks import Batches, map_batches, make_text_udf
from plantlake.llm.texts import Words, iter_text_chunks, make_translation_table
from plantlake.session import materialize

_OVERLAPS_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, bits: bigint, similarity: double>>"
_OVERLAP_ARROW_TYPE = pa.struct(
    dict.fromkeys(["item_id", "start", "end", "bits"], pa.int64())
    | {"similarity": pa.float64()}
)

_ALPHANUMERIC = make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)
# Spaces and punctuation from the Latin-1, General Punctuation, CJK and full-width blocks.
_UNICODE_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Scripts without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = (
    r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)

# Windows are fingerprinted in batches of about this many shingles.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching a window to a benchmark item.

    At a similarity of 0.8, the Hamming distance between fingerprints averages 10 and exceeds 18
    in about 1 of 500 cases. Exact duplicates have identical fingerprints.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 18


class HammingIndex:
    """Multi-index hash for Hamming radius search. With fingerprints split into ``m`` blocks, every
    match differs from the query by at most ``radius // m`` bits in at least one block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        # A block is most selective when it has about as many values as there are fingerprints.
        n_blocks = max(min(round(64 / math.log2(len(fingerprints) + 1)), radius + 1), 4)
        bounds = np.linspace(0, 64, n_blocks + 1).astype(int).tolist()
        masks, flips = [], []
        for low, high in pairwise(bounds):
            for n_flipped in range(radius // n_blocks + 1):
                for bits in combinations(range(low, high), n_flipped):
                    masks.append((1 << high) - (1 << low))
                    flips.append(sum(1 << bit for bit in bits))
        self._prints, self._radius = fingerprints, radius
        self._masks = np.array(masks, np.uint64)
        self._flips = np.array(flips, np.uint64)
        keys = (fingerprints[:, None] & np.unique(self._masks)).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // n_blocks

    def within_radius(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query indices, entry indices, Hamming distances) within the radius."""
        batch_size = max(1, (1 << 20) // max(len(self._flips), len(self._keys)))
        for start in range(0, len(queries), batch_size):
            keys = (
                (queries[start : start + batch_size, None] & self._masks) ^ self._flips
            ).ravel()
            lows, highs = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            key_idx, positions = expand_ranges(lows, highs)
            query_idx = start + key_idx // len(self._flips)
            entry_idx = self._entries[positions]
            distances = np.bitwise_count(queries[query_idx] ^ self._prints[entry_idx])
            matches = np.flatnonzero(distances <= self._radius)
            pair_keys = query_idx[matches] * len(self._prints) + entry_idx[matches]
            deduped = matches[np.unique(pair_keys, return_index=True)[1]]
            yield query_idx[deduped], entry_idx[deduped], distances[deduped]


def _normalize_words(texts: pa.Array) -> Words:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    spaced = pc.replace_substring_regex(
        casefolded, f"{_UNICODE_SEPARATORS}|({_UNSPACED_SCRIPTS})", r" \1 "
    )
    return Words(spaced, _ALPHANUMERIC)


@dataclass
class _Shingles:
    """Shingles starting at each word of a text batch, with weight prefix sums in ``totals``."""

    words: Words
    length: int
    hashes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's weighted SimHash from prefix sums of per-bit votes.

        Both ``starts`` and ``stops`` must be non-decreasing.
        """
        fingerprints = []
        batch_size = max(1, _SHINGLE_BATCH_SIZE // int((stops - starts).max()))
        for offset in range(0, len(starts), batch_size):
            lows = starts[offset : offset + batch_size]
            highs = stops[offset : offset + batch_size]
            _, covered = expand_ranges(
                np.maximum(lows, np.append(0, highs[:-1])), highs
            )
            signs = 2 * unpack_bits(self.hashes[covered]).view(np.int8) - 1
            votes = np.zeros((len(covered) + 1, 64), np.int64)
            np.cumsum(signs * self.weights[covered, None], axis=0, out=votes[1:])
            lows = np.searchsorted(covered, lows)
            highs = np.searchsorted(covered, highs)
            fingerprints.append(pack_bits(votes[highs] > votes[lows]))
        return np.concatenate(fingerprints)

    def windows(
        self, hits: np.ndarray, size: int, min_weight: float
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start, stop and hit weight of each window of ``size`` shingles
        whose ``hits`` could reach ``min_weight``. A shorter text forms a single window.
        """
        offsets = self.words.firsts
        cum_weights = lengths_to_offsets(self.weights[hits])
        text_idx = np.searchsorted(offsets, hits, "right") - 1
        begins = offsets[text_idx]
        ends = offsets[text_idx + 1] - self.length + 1
        # Anchor each window on its first hit so it is generated only once.
        min_starts = np.maximum(begins, np.concatenate([[0], hits + 1])[:-1])
        max_weights = cum_weights[np.searchsorted(hits, hits + size)] - cum_weights[:-1]
        anchors = np.flatnonzero((max_weights >= min_weight) & (hits < ends))
        max_starts = np.minimum(
            hits[anchors], np.maximum(ends[anchors] - size, begins[anchors])
        )
        anchor_idx, starts = expand_ranges(
            np.maximum(min_starts[anchors], hits[anchors] - size + 1), max_starts + 1
        )
        anchors = anchors[anchor_idx]
        stops = np.minimum(starts + size, ends[anchors])
        return (
            text_idx[anchors],
            starts,
            stops,
            cum_weights[np.searchsorted(hits, stops)] - cum_weights[anchors],
        )

    def bag(self, start: int, stop: int) -> Counter[bytes]:
        """Return the total weight of each shingle in a window, keyed by text rather than hash."""
        positions, bag = np.arange(start, stop), Counter()
        shingles = self.words.passages(positions, positions + self.length)
        for shingle, weight in zip(shingles, self.weights[start:stop].tolist()):
            bag[shingle] = bag.get(shingle, 0) + weight
        return bag


class _SizeBucket(NamedTuple):
    """Items with exactly ``size`` shingles, along with their shingle ids and Hamming index."""

    size: int
    items: np.ndarray
    shingles: np.ndarray
    index: HammingIndex


class _WindowMatch(NamedTuple):
    """A verified window, ordered by similarity. On ties, the earlier window compares greater."""

    similarity: float
    minus_start: int
    stop: int
    bits: int


class _SharedShingles(NamedTuple):
    """Hashes and item counts of shingles found in multiple items across the full benchmark."""

    hashes: np.ndarray
    holders: np.ndarray


class BenchmarkIndex:
    """Shingle weights for a set of benchmark items, with one Hamming index per item size.

    When indexing a single shard, weights come from the benchmark-wide ``shared`` shingles.
    """

    def __init__(
        self,
        items: list[tuple[int, str]],
        config: SimilarityConfig,
        shared: _SharedShingles | None = None,
    ) -> None:
        self._likeness = config
        shingle_words = config.shingle_words
        self._item_ids = [item_id for item_id, _ in items]
        words = _normalize_words(
            pa.array([text for _, text in items], pa.large_string())
        )
        hashes = words.shingle_hashes(shingle_words)
        offsets = words.firsts[:-1]
        sizes = np.diff(words.firsts) - shingle_words + 1
        item_idx, positions = expand_ranges(offsets, offsets + sizes)

        self._known, shingle_ids = np.unique(hashes[positions], return_inverse=True)
        item_counts = np.bincount(
            np.unique(shingle_ids * len(items) + item_idx) // len(items)
        )
        if shared is not None:
            # Unmatched window shingles affect similarity too, and may be other shards' boilerplate.
            shard_hashes = self._known
            self._known = np.union1d(self._known, shared.hashes)
            shingle_ids = np.searchsorted(self._known, shard_hashes)[shingle_ids]
            item_counts = np.ones(len(self._known))
            item_counts[np.searchsorted(self._known, shared.hashes)] = shared.holders
        self._known_weights = self.weight(item_counts)
        self._sieve = np.zeros(16 << len(self._known).bit_length(), bool)
        self._sieve[self._known.view(np.int64) & (len(self._sieve) - 1)] = True

        self._items, *_ = self._weighed(words)
        self._item_weights = np.bincount(
            item_idx, self._items.weights[positions], len(items)
        )
        self._classes = []
        shingle_item_sizes = sizes[item_idx]
        for size in np.unique(sizes[sizes > 0]).tolist():
            bucket_items = np.flatnonzero(sizes == size)
            starts = offsets[bucket_items]
            stops = offsets[bucket_items] + size
            index = HammingIndex(self._items.fingerprints(starts, stops), config.radius)
            bucket_shingles = np.unique(shingle_ids[shingle_item_sizes == size])
            self._classes.append(
                _SizeBucket(size, bucket_items, bucket_shingles, index)
            )

        # Index each item shorter than a shingle as a single shingle containing all its words.
        self._shorter, n_words = [], np.diff(words.firsts)
        for length in np.unique(
            n_words[(n_words > 0) & (n_words < shingle_words)]
        ).tolist():
            short_items = [items[i] for i in np.flatnonzero(n_words == length)]
            exact_config = replace(config, shingle_words=length, radius=0)
            self._shorter.append(BenchmarkIndex(short_items, exact_config))

    @staticmethod
    def weight(item_counts: np.ndarray) -> np.ndarray:
        """Compute shingle weights from item counts. Integer weights keep the sums exact."""
        return np.ceil(64 / (1 + np.log2(item_counts))).astype(np.int32)

    def _weighed(self, words: Words) -> tuple[_Shingles, np.ndarray, np.ndarray]:
        """Return weighted shingles, plus the positions and ids of those found in the index.
        Unknown shingles get the maximum weight."""
        shingle_words = self._likeness.shingle_words
        hashes = words.shingle_hashes(shingle_words)
        hits = np.flatnonzero(
            self._sieve[hashes.view(np.int64) & (len(self._sieve) - 1)]
        )
        shingle_ids = np.searchsorted(self._known, hashes[hits]).clip(
            max=len(self._known) - 1
        )
        is_known = self._known[shingle_ids] == hashes[hits]
        weights = np.full(len(hashes), self.weight(np.array(1)))
        weights[hits[is_known]] = self._known_weights[shingle_ids[is_known]]
        shingles = _Shingles(
            words, shingle_words, hashes, weights, lengths_to_offsets(weights)
        )
        return shingles, hits[is_known], shingle_ids[is_known]

    def _candidates(
        self, shingles: _Shingles, hits: np.ndarray, bucket: _SizeBucket
    ) -> Iterator[tuple]:
        """Yield (text index, item index, start, stop, Hamming distance, similarity upper bound) per
        candidate window. Each batch is grouped by text and item, highest bound first.
        """
        threshold = self._likeness.similarity * (1 - 1e-9)
        min_weight = self._item_weights[bucket.items].min()
        text_idx, starts, stops, hit_weights = shingles.windows(
            hits, bucket.size, threshold * min_weight
        )
        weights = shingles.totals[stops] - shingles.totals[starts]
        eligible = np.flatnonzero(
            hit_weights >= threshold * np.maximum(weights, min_weight)
        )
        if not len(eligible):
            return
        fingerprints = shingles.fingerprints(starts[eligible], stops[eligible])
        for query_idx, entry_idx, distances in bucket.index.within_radius(fingerprints):
            matches = eligible[query_idx]
            item_idx = bucket.items[entry_idx]
            overlap = np.minimum(hit_weights[matches], self._item_weights[item_idx])
            upper_bounds = overlap / (
                weights[matches] + self._item_weights[item_idx] - overlap
            )
            order = np.lexsort((-upper_bounds, item_idx, text_idx[matches]))
            columns = (
                text_idx[matches],
                item_idx,
                starts[matches],
                stops[matches],
                distances,
                upper_bounds,
            )
            yield from zip(*(column[order].tolist() for column in columns))

    def _best_window(
        self, shingles: _Shingles, candidates: Iterable[tuple], best: _WindowMatch
    ) -> _WindowMatch:
        """Verify the candidates for one (text, item) pair that could improve on ``best``."""
        offsets, item_bag = self._items.words.firsts, None
        for _, item_idx, start, stop, distance, upper_bound in candidates:
            if (upper_bound, -start) > best[:2]:
                end = offsets[item_idx + 1] - shingles.length + 1
                item_bag = item_bag or self._items.bag(offsets[item_idx], end)
                window_bag = shingles.bag(start, stop)
                intersection = (window_bag & item_bag).total()
                similarity = intersection / (
                    window_bag.total() + item_bag.total() - intersection
                )
                best = max(best, _WindowMatch(similarity, -start, stop, distance))
        return best

    def _search(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, overlap) for matching items that are at least one shingle long."""
        shingles, hits, shingle_ids = self._weighed(words)
        # The sentinel starts past the last word, so any window meeting the threshold outranks it.
        sentinel = _WindowMatch(self._likeness.similarity, -len(shingles.words), 0, 0)
        best: dict[tuple[int, int], _WindowMatch] = {}
        for bucket in self._classes:
            candidates = self._candidates(
                shingles, hits[np.isin(shingle_ids, bucket.shingles)], bucket
            )
            for pair, group in groupby(candidates, itemgetter(0, 1)):
                window = self._best_window(shingles, group, best.get(pair, sentinel))
                if window > sentinel:
                    best[pair] = window

        for (text_idx, item_idx), (
            similarity,
            minus_start,
            stop,
            distance,
        ) in best.items():
            offset = int(shingles.words.firsts[text_idx])
            span = -minus_start - offset, stop + shingles.length - 1 - offset
            yield text_idx, (self._item_ids[item_idx], *span, distance, similarity)

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return each text's most similar window per matching item, taking the earliest on ties."""
        words = _normalize_words(texts)
        overlaps_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for index in (self, *self._shorter):
            for text_idx, overlap in index._search(words):
                overlaps_by_text[text_idx].append(overlap)
        return pa.array(overlaps_by_text, pa.list_(_OVERLAP_ARROW_TYPE))


def _find_shared_shingles(items: DataFrame, shingle_words: int) -> _SharedShingles:
    def count_items(batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                words = _normalize_words(texts)
                item_idx, positions = expand_ranges(
                    words.firsts[:-1], words.firsts[1:] - shingle_words + 1
                )
                hashes = words.shingle_hashes(shingle_words)[positions]
                hashes, shingle_ids = np.unique(hashes, return_inverse=True)
                item_counts = np.bincount(
                    np.unique(shingle_ids * len(texts) + item_idx) // len(texts)
                )
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "holders": item_counts}
                )

    counts = map_batches(
        items.select("text"), count_items, "hash bigint, holders bigint"
    )
    counts = counts.groupBy("hash").agg(F.sum("holders").alias("holders"))
    shared = counts.filter(F.col("holders") > 1).toArrow()
    return _SharedShingles(
        shared["hash"].to_numpy().view(np.uint64), shared["holders"].to_numpy()
    )


def _build_shard_indexes(
    benchmark: DataFrame, config: SimilarityConfig, shard_chars: int
) -> Iterator[BenchmarkIndex]:
    """Yield one index per shard, built on an executor with benchmark-wide shingle weights."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter(
        F.length("text") > 0
    )
    items = materialize(items.distinct(), "items")
    n_shards = math.ceil(
        items.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] / shard_chars
    )
    sc = items.sparkSession.sparkContext
    shared_bc = sc.broadcast(_find_shared_shingles(items, config.shingle_words))
    for shard in range(n_shards):
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).coalesce(1)
        index_rdd = shard_df.rdd.glom().map(
            lambda rows: BenchmarkIndex(rows, config, shared_bc.value)
        )
        yield from index_rdd.collect()
    shared_bc.destroy()


def _find_overlaps(index_bc: Broadcast[BenchmarkIndex]) -> Column:
    return make_text_udf(
        lambda texts: index_bc.value.overlaps(texts), _OVERLAPS_SCHEMA
    )("text")


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlaps",
    config: SimilarityConfig = SimilarityConfig(),
    shard_chars: int = 8 << 20,
) -> DataFrame:
    """Add or replace ``output_col`` with the benchmark items found in each row's text.

    Each overlap has the ``item_id``, the best window's ``start`` and ``end`` word offsets, the
    fingerprint Hamming distance (``bits``) and the ``similarity``. Words are case-insensitive runs
    of letters and digits; in scripts without spaces, each character is a word. A text shorter than
    an item is compared as a whole, and an item shorter than a shingle must match exactly. Texts and
    items without words never match. Rows are processed independently, so null ids and duplicate
    rows need no special handling. Items are deduplicated. Empty tables produce no overlaps.

    Documents are never shuffled. The benchmark (``item_id``, ``text``) is broadcast in shards of
    about ``shard_chars`` characters, with one pass over the documents per shard. Every shard holds
    the weights of all shingles shared between items, so sharding does not affect the results.
    """
    docs = docs.withColumn(output_col, F.array().cast(_OVERLAPS_SCHEMA))
    index_bc = None
    for shard in _build_shard_indexes(benchmark, config, shard_chars):
        if index_bc:
            docs = materialize(docs, "overlaps")
            index_bc.destroy()
        index_bc = docs.sparkSession.sparkContext.broadcast(shard)
        docs = docs.withColumn(
            output_col, F.sort_array(F.concat(output_col, _find_overlaps(index_bc)))
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows where ``with_overlaps`` finds a benchmark item, preserving all input columns."""
    tmp_col = unique_column_name(docs, "overlaps")
    return (
        with_overlaps(docs, benchmark, tmp_col, config)
        .filter(F.size(tmp_col) == 0)
        .drop(tmp_col)
    )
