"""Row and null counts across multiple tables, used in job summaries."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from plantlake.functions.measures import null_cells


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from string and numeric literals.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    records_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = F.from_json(F.lit(records_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def row_to_string_array(columns: Iterable[str]) -> Column:
    """Losslessly encode a row as a string array, so rows with different schemas fit one column."""
    return F.expr(f"array({', '.join(f'string(`{name}`)' for name in columns)})")


def tally(
    spark: SparkSession, tables: Mapping[str, DataFrame], nulls: bool = False
) -> DataFrame:
    """Return row_count per table_name, plus null_cells if ``nulls``. Includes empty tables."""
    ddl = "table_name string, row_count int, null_cells int"
    zero_counts = literal_table(spark, [(name, 0, 0) for name in tables], ddl)
    one, zero = F.lit(1), F.lit(0)
    per_row_counts = (
        df.select(F.lit(name), one, null_cells(df) if nulls else zero)
        for name, df in tables.items()
    )
    count_cols = ("row_count", "null_cells") if nulls else ("row_count",)
    sums = (F.sum(name).alias(name) for name in count_cols)
    return (
        reduce(DataFrame.union, per_row_counts, zero_counts)
        .groupBy("table_name")
        .agg(*sums)
    )
