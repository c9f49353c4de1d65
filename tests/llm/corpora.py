"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "  ÉCOLE École\u00a0x 😀 日本語\u2028\x1c\x85 end\x00 "),
    (9006, "twice the very same row"),
    (9006, "twice the very same row"),
    (9006, "the same id with another text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id there is"),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate synthetic words with Zipf-distributed frequencies, as in natural language."""
    ranks = range(1, vocab_size + 1)
    sampled = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=num_words
    )
    syllables = "ba de fi go ku la me ni po ru".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in sampled
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def _to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    table_name: str = "documents",
    clashing: str = "",
) -> DataFrame:
    """Build a three-partition DataFrame, adding ``clashing`` columns to test name collisions."""
    df = spark.createDataFrame(_to_arrow_table(table_name, rows)).repartition(3)
    return (
        df.withColumns(dict.fromkeys(clashing.split(), F.lit("mine")))
        if clashing
        else df
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=SCHEMAS[name].names
    )
    return list(zip(*table.to_pydict().values()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
