"""Helpers for comparing Spark results with DuckDB and pure Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plantlake.twin_sql import get_reference_sql, with_reference_ctes
from tests.deliveries import TABLES

# The first column of these fact tables is a surrogate key with unique but arbitrary values.
FACTS_WITH_ARBITRARY_KEYS = (
    "fact_alerts",
    "fact_maintenance",
    "fact_production",
    "fact_quality",
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the local time zone."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(with_reference_ctes(query)).fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        str(row),
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for doubles."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> int:
    """Check column names, types and rows against the reference query, and return the row count."""
    cursor = connect_duckdb(data_dir).execute(get_reference_sql(name))
    expected_types = [(column, str(dtype)) for column, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in expected_types
    ]
    actual, expected = collect_rows(df), cursor.fetchall()
    if name in FACTS_WITH_ARBITRARY_KEYS:
        assert len({row[0] for row in actual} - {None}) == len(actual)
        actual, expected = [row[1:] for row in actual], [row[1:] for row in expected]
    assert_same_rows(actual, expected)
    return len(actual)


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
