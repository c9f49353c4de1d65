"""Helpers for reading corpus tables, building document keys and making train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.session import configure_session

DOCUMENT_KEY_SCHEMA = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def document_key() -> Column:
    """Build a document join and sort key that handles duplicate or null ids. Null ids sort last."""
    # Cast to the exact type the key has once stored, so joins on it preserve partitioning.
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).cast(DOCUMENT_KEY_SCHEMA)


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` excluded from training.

    Documents with a null id belong to no fold and are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
