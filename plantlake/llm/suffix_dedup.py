"""Remove duplicate passages using a sparse, word-level suffix array.

Each window of ``min_words`` words selects a minimiser: the start of its lowest-hash seed (shingle).
Identical windows select the same offset, so only those suffixes are kept: about one in twenty.
They are sorted and compared with their neighbours, and the matches are extended left and right.
The result is exact: a word is repeated if and only if it lies in a window that occurs at least twice.

Suffixes with a unique seed are filtered out before their text is shuffled, and identical texts are
sorted only once. Frequent seeds are salted across several parts; each part emits the first
occurrence of each of its windows, and these are matched across parts in a final, small shuffle.
"""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from plantlake.llm.arrays import expand_ranges, to_list_array, find_run_boundaries
from plantlake.llm.documents import DOCUMENT_KEY_SCHEMA, document_key
from plantlake.llm.tasks import Batches, map_batches, map_groups, make_text_udf
from plantlake.llm.texts import PRESERVE_CASE, Words, iter_text_chunks
from plantlake.operators.joins import salted_join, union_by_name
from plantlake.session import materialize, spread

MIN_WORDS = 50
PART_ROWS = 4096

_SUFFIX_BATCH_SIZE = 1 << 13
_SUFFIXES_SCHEMA = f"part bigint, split boolean, key {DOCUMENT_KEY_SCHEMA}, position bigint, before binary, suffix binary"
_MATCHES_SCHEMA = (
    f"key {DOCUMENT_KEY_SCHEMA}, start bigint, end bigint, later boolean, window binary"
)
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "repeated": pa.list_(_SPAN_ARROW_TYPE),
        "removed": pa.list_(_SPAN_ARROW_TYPE),
    }
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


class _Minimisers(NamedTuple):
    """Minimisers at word ``positions``, whose windows span the words from ``starts`` to ``stops``.
    The minimisers of text ``t`` are the slice ``firsts[t]:firsts[t + 1]``."""

    seeds: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray


def _compute_minimisers(words: Words, min_words: int) -> _Minimisers:
    seed_words = max(1, min_words // 4)
    hashes = words.shingle_hashes(seed_words)
    # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    seeds_per_window = min_words - seed_words + 1
    while step := min(width, seeds_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    _, window_starts = expand_ranges(
        words.firsts[:-1], words.firsts[1:] - min_words + 1
    )
    argmins = (minima[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_boundaries = find_run_boundaries(argmins)
    positions = argmins[run_boundaries[:-1]]
    return _Minimisers(
        hashes[positions].view(np.int64),
        positions,
        window_starts[run_boundaries[:-1]],
        window_starts[run_boundaries[1:] - 1] + min_words,
        np.searchsorted(positions, words.firsts),
    )


def _sample_seeds(texts: pa.Array, min_words: int) -> pa.Array:
    words = Words(texts, PRESERVE_CASE)
    minimisers = _compute_minimisers(words, min_words)
    seeds = to_list_array(minimisers.seeds, minimisers.firsts)
    return pa.StructArray.from_arrays(
        [np.diff(words.firsts), seeds], ["n_words", "seeds"]
    )


def _extract_suffixes(batches: Batches, min_words: int) -> Batches:
    """Extract the left context and suffix of each ``wanted`` minimiser, bounded by its windows."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = Words(texts, PRESERVE_CASE)
            minimisers = _compute_minimisers(words, min_words)
            candidates = batch["wanted"][rows].flatten()
            text_indices = batch["wanted"][rows].value_parent_indices().to_numpy()
            for start in range(0, len(candidates), _SUFFIX_BATCH_SIZE):
                chunk = slice(start, start + _SUFFIX_BATCH_SIZE)
                local_indices, part_ids, is_split = candidates[chunk].flatten()
                minimiser_indices = (
                    minimisers.firsts[text_indices[chunk]] + local_indices.to_numpy()
                )
                positions = minimisers.positions[minimiser_indices]
                yield pa.record_batch(
                    {
                        "part": part_ids,
                        "split": is_split,
                        "key": batch["key"][rows].take(text_indices[chunk]),
                        "position": positions - words.firsts[text_indices[chunk]],
                        "before": words.passages(
                            minimisers.starts[minimiser_indices], positions
                        ),
                        "suffix": words.passages(
                            positions, minimisers.stops[minimiser_indices]
                        ),
                    }
                )


def _encode_word_ids(
    passages: pa.Array, width: int, backwards: bool = False
) -> np.ndarray:
    """Dictionary-encode each passage as a zero-padded row of word ids."""
    words = Words(passages.cast(pa.large_binary()), PRESERVE_CASE)
    lengths = np.diff(words.firsts)
    rows, positions = expand_ranges(np.zeros_like(lengths), lengths)
    word_ids = np.zeros((len(passages), width), np.int32)
    positions = lengths[rows] - 1 - positions if backwards else positions
    word_ids[rows, positions] = (
        words.column().dictionary_encode().indices.to_numpy() + 1
    )
    return word_ids


def _common_prefix_lengths(word_ids: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in words."""
    in_prefix = np.logical_and.accumulate(
        (word_ids[1:] == word_ids[:-1]) & (word_ids[1:] > 0), axis=1
    )
    return np.concatenate([[0], in_prefix.sum(axis=1)])


def _find_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return repeated spans, flagging occurrences after the first as ``later``. For split parts,
    also emit the first occurrence of each window, with its digest in ``window``."""
    num_suffixes = len(suffixes)
    right_ids = _encode_word_ids(suffixes["suffix"], min_words)
    left_ids = _encode_word_ids(suffixes["before"], min_words, backwards=True)
    right_lcp = _common_prefix_lengths(right_ids)
    left_order = np.lexsort(left_ids.T[::-1])
    left_lcp = _common_prefix_lengths(left_ids[left_order])
    left_rank = np.argsort(left_order)
    sort_keys = pa.table(
        [*suffixes["key"].flatten(), suffixes["position"]], list("abcd")
    )
    corpus_order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()

    # Column d represents the window that starts d words before the suffix.
    offsets = np.arange(min_words)
    is_valid = (offsets <= (left_ids > 0).sum(axis=1)[:, None]) & (
        right_ids[:, ::-1] > 0
    )
    has_next, has_previous = np.zeros((2, num_suffixes, min_words), bool)
    for offset in np.flatnonzero(is_valid.any(axis=0)):
        rows = corpus_order[is_valid[corpus_order, offset]]
        right_groups = np.cumsum(right_lcp < min_words - offset)[rows]
        window_ids = (
            right_groups * (num_suffixes + 1)
            + np.cumsum(left_lcp < offset)[left_rank[rows]]
        )
        order = np.argsort(window_ids, kind="stable")
        duplicates = np.flatnonzero(np.diff(window_ids[order]) == 0)
        has_next[rows[order[duplicates]], offset] = has_previous[
            rows[order[duplicates + 1]], offset
        ] = True

    def build_spans(
        rows, max_offset, min_offset, is_later, digests=None
    ) -> pa.RecordBatch:
        positions = suffixes["position"].to_numpy()[rows]
        return pa.record_batch(
            {
                "key": suffixes["key"].take(rows),
                "start": positions - max_offset,
                "end": positions - min_offset + min_words,
                "later": np.full(len(rows), is_later),
                "window": pa.array(digests or [None] * len(rows), pa.binary()),
            }
        )

    span_batches = []
    for mask, is_later in (has_next & ~has_previous, False), (has_previous, True):
        # All windows of a suffix overlap, so they merge into a single span.
        rows = np.flatnonzero(mask.any(axis=1))
        max_offset = min_words - 1 - mask[rows, ::-1].argmax(axis=1)
        span_batches.append(
            build_spans(rows, max_offset, mask[rows].argmax(axis=1), is_later)
        )

    split_rows = np.flatnonzero(suffixes["split"].to_numpy(zero_copy_only=False))
    segments = (suffixes[name].take(split_rows) for name in ("before", "suffix"))
    words = Words(
        pc.binary_join_element_wise(*segments, b"").cast(pa.large_binary()),
        PRESERVE_CASE,
    )
    rows, offset = np.nonzero((is_valid & ~has_previous)[split_rows])
    starts = (words.firsts[:-1] + (left_ids[split_rows] > 0).sum(axis=1))[rows] - offset
    digests = list(map(xxh3_128_digest, words.passages(starts, starts + min_words)))
    return pa.concat_batches(
        [*span_batches, build_spans(split_rows[rows], offset, offset, False, digests)]
    )


def _select_candidate_suffixes(canonical_docs: DataFrame, part_rows: int) -> DataFrame:
    """Select each document's minimisers with non-unique seeds and assign them parts for sorting."""
    # Shuffle seeds with a compact surrogate document id; materializing keeps that id stable.
    canonical_docs = materialize(
        canonical_docs.withColumn("row", F.monotonically_increasing_id()), "seeds"
    )
    seeds = canonical_docs.select("row", F.posexplode("seeds").alias("number", "seed"))
    frequent_seeds = seeds.groupBy("seed").count().filter(F.col("count") > part_rows)
    part_counts = frequent_seeds.select(
        "seed", F.ceil(F.col("count") / part_rows).alias("parts")
    )
    part_id = F.xxhash64("seed", F.pmod(F.xxhash64("number", "row"), "parts"))
    candidates = (
        salted_join(seeds, part_counts, "seed", salt="row")
        .select(
            "row", "number", part_id.alias("part"), F.isnotnull("parts").alias("split")
        )
        .withColumn("company", F.count("*").over(Window.partitionBy("part")))
        .filter(F.col("split") | (F.col("company") > 1))
        .groupBy("row")
        .agg(F.collect_list(F.struct("number", "part", "split")).alias("wanted"))
    )
    return candidates.join(canonical_docs, "row").select("key", "wanted")


def _match_across_parts(matches: DataFrame) -> DataFrame:
    """Keep confirmed spans, plus windows from split parts that also occur in another part."""
    is_confirmed = F.col("window").isNull()
    window_spec = Window.partitionBy(
        "window", F.when(is_confirmed, F.col("key"))
    ).orderBy("key", "start")
    has_previous, has_next = (
        shift("start").over(window_spec).isNotNull() for shift in (F.lag, F.lead)
    )
    return (
        matches.withColumns({"earlier": has_previous, "further": has_next})
        .filter(is_confirmed | F.col("earlier") | F.col("further"))
        .withColumn(
            "later", F.when(is_confirmed, F.col("later")).otherwise(F.col("earlier"))
        )
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _deduplicate_text(text: str, spans: list[dict]) -> tuple:
    removed = _merge_spans([span for span in spans if span["later"]])
    if removed:
        words = _WORD_AND_SPACE.findall(text)
        leading_whitespace = text[: len(text) - sum(map(len, words))]
        for start, end in reversed(removed):
            del words[start:end]
        text = leading_whitespace + "".join(words)
    return text, _merge_spans(spans), removed


def _deduplicate_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            text_spans and _deduplicate_text(text, text_spans)
            for text, text_spans in rows
        ],
        _DEDUP_RESULT_ARROW_TYPE,
    )


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, part_rows: int = PART_ROWS
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs earlier in the corpus.

    Each output row has ``doc_id``, ``n_words``, the remaining ``text`` and two span arrays
    (``start`` and ``end`` word offsets): ``repeated`` for all occurrences, ``removed`` for all but
    the first. Words are compared exactly, ignoring whitespace, and removed with their trailing
    whitespace. Occurrences are ordered by id (nulls last), then text hash, then position.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document
    and get the same result. Extra columns are ignored, and empty input produces empty output.
    ``part_rows`` sets the approximate number of suffixes per part and does not affect the result.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    sample = partial(_sample_seeds, min_words=min_words)
    sample = make_text_udf(sample, "struct<n_words: bigint, seeds: array<bigint>>")(
        "text"
    )
    digest = F.unhex(F.sha2("text", 256))
    doc_seeds = keyed_docs.select("key", digest.alias("digest"), sample.alias("sample"))
    doc_seeds = materialize(doc_seeds.select("key", "digest", "sample.*"), "minimisers")

    texts = doc_seeds.filter(F.col("n_words") >= min_words).groupBy("digest")
    canonical_docs = texts.agg(
        F.min("key").alias("key"), F.first("seeds").alias("seeds")
    ).drop("digest")
    duplicate_texts = texts.agg(
        F.min("key").alias("original"), F.max("key").alias("last")
    )
    duplicate_texts = duplicate_texts.filter(F.col("original") != F.col("last")).drop(
        "last"
    )
    doc_metadata = salted_join(
        doc_seeds.drop("seeds"), duplicate_texts, "digest", salt="key"
    )

    # Repartition the texts once so that both joins reuse the same shuffle.
    keyed_docs = spread(keyed_docs, "key")
    candidates = materialize(
        _select_candidate_suffixes(canonical_docs, part_rows), "wanted"
    )
    candidates = keyed_docs.join(candidates, "key").dropDuplicates(["key"])
    suffixes = map_batches(
        candidates, partial(_extract_suffixes, min_words=min_words), _SUFFIXES_SCHEMA
    )
    match_suffixes = partial(_find_matches, min_words=min_words)
    matches = _match_across_parts(
        map_groups(suffixes, "part", "suffix", match_suffixes, _MATCHES_SCHEMA)
    )

    full_text_span = {
        "start": F.lit(0),
        "end": F.col("n_words"),
        "later": F.col("key") != F.col("original"),
    }
    span = F.when(F.col("later").isNotNull(), F.struct("start", "end", "later"))
    doc_spans = (
        union_by_name(matches, doc_metadata.withColumns(full_text_span))
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"))
    )
    deduplicate_udf = make_text_udf(
        _deduplicate_texts,
        f"struct<text: string, repeated: {_SPANS_SCHEMA}, removed: {_SPANS_SCHEMA}>",
    )
    udf_inputs = (
        F.when(F.size("spans") > 0, F.col(name)) for name in ("text", "spans")
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return (
        keyed_docs.join(doc_spans, "key", "left")
        .withColumn("cut", deduplicate_udf(*udf_inputs))
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("cut.text", "text").alias("text"),
            F.coalesce("cut.repeated", empty_spans).alias("repeated"),
            F.coalesce("cut.removed", empty_spans).alias("removed"),
        )
    )
