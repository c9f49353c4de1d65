"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the schema of ``documents``, including any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.cli import main
from plantlake.llm.decontamination import drop_contaminated
from plantlake.llm.documents import read_table, unique_column_name
from plantlake.llm.jobs import MIN_QUALITY, packing_layout, quality_model
from plantlake.llm.packing import assemble_sequences, tokenize_and_split, pack
from plantlake.llm.pii import fit_span_model
from plantlake.llm.simhash import drop_near_duplicates
from plantlake.session import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``. The classifier is trained on the documents
    and labels in ``sf_dir`` and scores only the text, treating null as an empty string.
    """
    return docs.filter(quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each cluster. Texts with no words
    form a single cluster, and identical rows are reduced to one."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` if that column exists.
    No rows are dropped, and rows without PII are unchanged."""
    masked_col = unique_column_name(docs, "masked")
    docs = docs.withColumn(masked_col, fit_span_model(docs).redact("text"))
    if "n_chars" in docs.columns:
        masked_length = F.length(masked_col).cast(docs.schema["n_chars"].dataType)
        updated_length = F.when(F.col(masked_col) != F.col("text"), masked_length)
        docs = docs.withColumn("n_chars", updated_length.otherwise(F.col("n_chars")))
    return docs.withColumn("text", F.col(masked_col)).drop(masked_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences. A null or empty text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def _apply(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized as Parquet in the shared
    directory, so losing an executor recomputes at most part of one stage."""
    return _apply(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the sequences packed by ``run`` for training, one row of token IDs per sequence."""
    return assemble_sequences(
        pack(tokenize_and_split(_apply(spark, sf_dir, STAGES[:-1])))
    )


if __name__ == "__main__":
    main([run, training_sequences])
