"""Smoothed unigram scoring, used as a baseline for stronger language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words, including
long ones such as footer links, are broadcast for map-side lookup. All other words are joined to the
vocabulary. Only words over 4 KB can be hot keys in that join, and adaptive query execution splits
the resulting skewed partitions by byte size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.llm.arrays import to_list_array, to_struct_array
from plantlake.llm.tasks import Batches, map_batches, make_text_udf
from plantlake.llm.texts import LOWER_CASE, Words, iter_text_chunks
from plantlake.operators.joins import union_by_name
from plantlake.session import materialize

SMOOTHING = 0.1
MAX_COMMON_WORDS = 1 << 18

# The broadcast allows one long word for every _SHORT_PER_LONG short words.
_SHORT_WORD_BYTES = 48
_LONG_WORD_BYTES = 4096
_SHORT_PER_LONG = 256
# Bytes of words a task buffers and pre-aggregates before emitting partial counts to the shuffle.
_HELD_BYTES = 64 << 20
# Each lookup rebuilds the hash table of common words, so use large chunks to amortize the cost.
_LOOKUP_BYTES = 12 << 20
_TEXT_STATS_SCHEMA = (
    "struct<words: bigint, common: bigint, log_counts: double, rare: array<binary>>"
)


def _partial_counts(batches: Batches) -> Batches:
    def count_words(word_arrays: list[pa.Array]) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(word_arrays, pa.large_binary()))
        return pa.record_batch(counts.flatten(), ["item", "count"])

    buffer: list[pa.Array] = []
    for batch in batches:
        buffer += (
            Words(texts, LOWER_CASE).column()
            for _, texts in iter_text_chunks(batch["text"])
        )
        if sum(words.nbytes for words in buffer) > _HELD_BYTES:
            yield count_words(buffer)
            buffer = []
    yield count_words(buffer)


def _compute_text_stats(texts: pa.Array, common: pa.Table) -> pa.Array:
    """Return each text's word count, common-word count and log-count sum, and rare words."""
    words = Words(texts, LOWER_CASE)
    word_ids = (
        pc.index_in(words.column(), common["item"]).fill_null(len(common)).to_numpy()
    )
    rare_indices = np.flatnonzero(word_ids == len(common))
    rare_offsets = np.searchsorted(rare_indices, words.firsts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
    log_counts = np.bincount(
        text_indices, np.append(common["log"], 0).take(word_ids), len(texts)
    )
    return to_struct_array(
        words=np.diff(words.firsts),
        common=np.diff(words.firsts - rare_offsets),
        log_counts=log_counts.astype(np.float64),
        rare=to_list_array(
            words.column().take(rare_indices).cast(pa.binary()), rare_offsets
        ),
    )


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model over ASCII-lowercased words, plus one end-of-text token per text."""

    counts: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int

    def common_words(self, common: int = MAX_COMMON_WORDS) -> DataFrame:
        """Return ``counts`` for the ``common`` most frequent short words and the top few long
        words. With the default limit, these words take at most 16 MB."""

        def get_top_words(min_bytes: int, max_bytes: int, limit: int) -> DataFrame:
            candidates = self.counts.filter(
                F.length("item").between(min_bytes, max_bytes)
            )
            return candidates.orderBy(F.desc("count"), "item").limit(limit)

        max_long_words = math.ceil(common / _SHORT_PER_LONG)
        return union_by_name(
            get_top_words(0, _SHORT_WORD_BYTES, common),
            get_top_words(_SHORT_WORD_BYTES + 1, _LONG_WORD_BYTES, max_long_words),
        )

    def score(
        self, docs: DataFrame, *kept: Column | str, common: int = MAX_COMMON_WORDS
    ) -> DataFrame:
        """Return each row's ``kept`` columns, ``n_tokens``, ``n_known`` and log10 probability
        ``base_score``. Null or empty text is scored as a single end-of-text token.

        Broadcasting ``common_words`` is an optimization and does not affect the result.
        """
        common_vocab = self.common_words(common)
        log_count = F.log10(F.col("count") + SMOOTHING).alias("log")
        common_vocab = docs.sparkSession.sparkContext.broadcast(
            common_vocab.select("item", log_count).toArrow()
        )
        stats_udf = make_text_udf(
            lambda texts: _compute_text_stats(texts, common_vocab.value),
            _TEXT_STATS_SCHEMA,
            _LOOKUP_BYTES,
        )
        doc_stats = docs.select(
            F.struct(*kept).alias("kept"), stats_udf("text").alias("tally")
        )
        doc_stats = doc_stats.select(
            "kept", "tally.*", F.monotonically_increasing_id().alias("row")
        )
        doc_stats = materialize(doc_stats, "tallies")

        rare_stats = (
            doc_stats.select("row", F.explode("rare").alias("item"))
            .join(self.counts, "item")
            .groupBy("row")
            .agg(F.count("*").alias("n"), F.sum(log_count).alias("logs"))
        )
        n_tokens = F.col("words") + 1
        n_known_words = F.col("common") + F.zeroifnull("n")
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("logs")
            + math.log10(self.ends + SMOOTHING)
        )
        log_counts += (F.col("words") - n_known_words) * math.log10(SMOOTHING)
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        return doc_stats.join(rare_stats, "row", "left").select(
            "kept.*",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(self.ends > 0)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
        )


def fit_unigram(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting the tokens in all rows, including duplicate rows."""
    counts = map_batches(
        docs.select("text"), _partial_counts, "item binary, count bigint"
    )
    counts = materialize(
        counts.groupBy("item").agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    n_docs = docs.count()
    return UnigramModel(counts, n_docs, n_words + n_docs, n_distinct + (n_docs > 0))
