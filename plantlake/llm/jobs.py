"""Jobs that run each operator on a corpus directory with production settings.

Expected tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.context_mixing import fit_mixing_model
from plantlake.llm.decontamination import with_overlaps
from plantlake.llm.documents import document_key, held_out, read_table
from plantlake.llm.neighbours import nearest_neighbours
from plantlake.llm.packing import tokenize_and_split, pack
from plantlake.llm.pii import (
    BASE_KINDS,
    base_spans,
    fit_span_model,
    build_redaction_edits,
)
from plantlake.llm.quality import QualityModel, fit_quality
from plantlake.llm.simhash import near_duplicate_groups
from plantlake.llm.suffix_dedup import remove_duplicate_passages
from plantlake.llm.token_counts import count_tokens
from plantlake.llm.unigram import fit_unigram
from plantlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    match_url_list,
    mine_rules,
    extract_path,
    create_url_list,
)

# Manually curated allow/block rules by host and path.
URL_LIST = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

QUALITY_FOLDS = 5
MIN_QUALITY = 0.3
LANGUAGE_MODEL_FOLDS = 10
QUERY_SAMPLE_INTERVAL = 100


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the allow/block list, falling back to mined rules.

    For rule mining, listed URLs use their verdict as the label. Other URLs are joined to document
    labels on the last number in their path, and count as blocked if toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    url_list = create_url_list(spark, URL_LIST)
    blocked = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(blocked.alias("unwanted"))
    )
    path_doc_id = F.regexp_extract(
        extract_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    )
    urls = pages.select("url").distinct()
    labelled_urls = (
        urls.join(match_url_list(urls, url_list), "url", "left")
        .withColumn("doc_id", path_doc_id.try_cast("bigint"))
        .join(labels, "doc_id", "left")
        .select(
            "url",
            F.coalesce(F.col("verdict") == BLOCK, F.col("unwanted")).alias("blocked"),
        )
    )
    return classify_urls(pages, url_list, mine_rules(labelled_urls))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items and spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_overlaps(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        F.coalesce(F.array_max("overlaps.similarity"), F.lit(0.0)).alias("similarity"),
        "overlaps",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""

    def count_words(spans_col: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            spans_col, zero, lambda acc, span: acc + span.end - span.start
        )

    return remove_duplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        "n_words",
        count_words("repeated").alias("repeated_words"),
        count_words("removed").alias("removed_words"),
        "repeated",
        "removed",
        "text",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    return pack(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout from best-fit packing of all documents into 1024-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the corpus quality classifier, excluding labels from the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(QUALITY_FOLDS))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its thresholded prediction."""
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        quality_model(spark, data_dir).score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the base PII types."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    docs = read_table(spark, data_dir, "documents")
    pii_spans = docs.select("doc_id", fit_span_model(docs).spans("text").alias("spans"))
    return pii_spans.select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, excluding self-matches, for vector ids divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models.

    Both models are trained on all documents outside the held-out fold.
    """
    docs = read_table(spark, data_dir, "documents")
    holdout = held_out(LANGUAGE_MODEL_FOLDS)
    unigram = fit_unigram(docs.filter(~holdout))
    mixing = fit_mixing_model(docs.filter(~holdout))
    join_key = document_key().alias("key")
    mixing_scores = mixing.score(docs, join_key).dropDuplicates(["key"])
    unigram_scores = unigram.score(docs, join_key, "doc_id", holdout.alias("held_out"))
    return unigram_scores.join(mixing_scores, "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("code.bits") * -math.log10(2)).alias("score"),
        (F.col("code.bits") / F.col("code.n_bytes")).alias("bits_per_byte"),
    )


def tokens_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document before and after redacting emails, addresses, cards and phones."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs.select("doc_id", "text"), edits=build_redaction_edits(base_spans("text"))
    )
    return counts.select("doc_id", "tokens_before", "n_tokens", "reencoded_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
