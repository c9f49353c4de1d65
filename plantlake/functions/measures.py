"""Arithmetic helpers that are safe on dirty data, with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*col_names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text for matching manually entered values."""
    return F.lower(F.trim(text))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(
        as_column(denominator) > 0, as_column(numerator) / as_column(denominator)
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Build an aggregate for the weighted mean, ignoring null values."""
    value = as_column(value)
    weight = as_column(weight)
    return safe_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: object, high: object) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)
    )


def present(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this pushes down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def null_cells(df: DataFrame) -> Column:
    """Count the null values in each row of ``df``."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    comparison. It does not push past a generator.
    """
    return F.explode(F.array(value))
