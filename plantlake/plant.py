"""A storage-independent interface to the plant's tables for reports and models.

``open_plant`` accepts either a lake populated by the daily job or a raw delivery. For a lake, it
reads the latest stored versions. For a delivery, it derives cleaned tables, dimensions and facts
on demand as part of the caller's query plan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from plantlake.functions.measures import alias_columns, sums
from plantlake.functions.times import Period
from plantlake.operators.cleaning import CLEANERS
from plantlake.operators.dimensions import build_dimension
from plantlake.operators.facts import FACTS, GOLD_TABLES
from plantlake.schemas import RAW_TABLES
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake, NoVersionError
from plantlake.sources.locations import Location


class StaleKeysError(RuntimeError):
    """A stored fact's surrogate keys are incompatible with the dimension version being read."""


class Plant(ABC):
    """The raw, cleaned and star-schema tables of a network of factories."""

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return a table as delivered. This saves a shuffle for jobs that tolerate duplicates."""

    @abstractmethod
    def clean(self, table: str) -> DataFrame:
        """Return a cleaned table, as stored in the processed layer."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return one of the twelve dimension tables."""

    @abstractmethod
    def fact(self, name: str, *columns: str, period: Period | None = None) -> DataFrame:
        """Return a fact table, optionally restricted to the given columns and period."""

    @abstractmethod
    def subtotals(
        self,
        name: str,
        group_keys: Sequence[str],
        aggregates: Mapping[str, Column],
        where: Column | str = "true",
        period: Period | None = None,
    ) -> DataFrame:
        """Return partial aggregates of a fact by ``group_keys``, with one or more rows per group.

        ``where`` and ``aggregates`` may reference the measures and the date and time keys.
        """

    def totals(
        self,
        name: str,
        group_keys: Sequence[str],
        where: Column | str = "true",
        period: Period | None = None,
        **additive_aggregates: Column,
    ) -> DataFrame:
        """Sum ``subtotals`` to exactly one row per group. The aggregates must be additive."""
        partials = self.subtotals(name, group_keys, additive_aggregates, where, period)
        return partials.groupBy(*group_keys).agg(*sums(*additive_aggregates))

    def create_views(self, tables: Iterable[str] = GOLD_TABLES) -> None:
        """Register dimensions and facts as temporary views under their table names."""
        for name in tables:
            df = self.fact(name) if name in FACTS else self.dimension(name)
            df.createOrReplaceTempView(name)


def _filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    return df.filter(period.covers_key()) if period else df


class DeliveredPlant(Plant):
    """Derives every table from a raw delivery."""

    def __init__(self, delivery: Delivery) -> None:
        self.delivery = delivery
        self._cleaned: dict[str, DataFrame] = {}
        self._dimensions: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return self.delivery.table(table)

    def clean(self, table: str) -> DataFrame:
        if table not in self._cleaned:
            self._cleaned[table] = CLEANERS[table](self.raw(table))
        return self._cleaned[table]

    def dimension(self, name: str) -> DataFrame:
        if name not in self._dimensions:
            self._dimensions[name] = build_dimension(
                self.delivery.spark, name, self.clean
            )
        return self._dimensions[name]

    def fact(self, name: str, *columns: str, period: Period | None = None) -> DataFrame:
        fact = FACTS[name]
        columns = columns or fact.columns
        required_columns = list(dict.fromkeys([*columns, "date_sk"]))
        df = fact.build(self._events(name, period), self.dimension, required_columns)
        return _filter_by_period(df, period).select(*columns)

    def subtotals(
        self,
        name: str,
        group_keys: Sequence[str],
        aggregates: Mapping[str, Column],
        where: Column | str = "true",
        period: Period | None = None,
    ) -> DataFrame:
        fact = FACTS[name]
        measures_df = _filter_by_period(
            fact.measured(self._events(name, period)), period
        ).filter(where)
        return fact.subtotals(measures_df, self.dimension, group_keys, aggregates)

    def _events(self, name: str, period: Period | None) -> DataFrame:
        """Return cleaned events, filtered on the source time column for predicate pushdown."""
        fact = FACTS[name]
        if period is None:
            return self.clean(fact.source)
        is_string = RAW_TABLES[fact.source].types[fact.dated_by] == "string"
        in_period = period.covers_text if is_string else period.covers
        return CLEANERS[fact.source](
            self.raw(fact.source).filter(in_period(fact.dated_by))
        )


class StoredPlant(Plant):
    """Reads a lake's latest table versions, taking gold tables from the last completed transform.

    A fact is only read with dimension versions that are compatible with its surrogate keys.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._star = lake.output.settled()
        self._in_use: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        """Return the raw table, or the processed one if it was built directly from a delivery."""
        return (
            self.lake.raw.read(table)
            if self.lake.raw.newest(table)
            else self.clean(table)
        )

    def clean(self, table: str) -> DataFrame:
        return self.lake.processed.read(table)

    def dimension(self, name: str) -> DataFrame:
        return self._gold(name)

    def fact(self, name: str, *columns: str, period: Period | None = None) -> DataFrame:
        df = self._gold(name, period)
        return df.select(*columns) if columns else df

    def subtotals(
        self,
        name: str,
        group_keys: Sequence[str],
        aggregates: Mapping[str, Column],
        where: Column | str = "true",
        period: Period | None = None,
    ) -> DataFrame:
        return (
            self.fact(name, period=period)
            .filter(where)
            .groupBy(*group_keys)
            .agg(*alias_columns(aggregates))
        )

    def _gold(self, name: str, period: Period | None = None) -> DataFrame:
        if name not in self._star:
            raise NoVersionError(f"No transform has completed {name!r} in this lake.")
        for dimension, version in self.lake.output.keyed_with(
            name, self._star[name]
        ).items():
            self._fit(dimension, version, name)
            self._in_use.add(dimension)
        self._in_use.add(name)
        return self.lake.output.read(name, self._star[name], period)

    def _fit(self, dimension: str, version: str, fact: str) -> None:
        """Fall back to the dimension version a fact was built with if the keys are incompatible.

        Raise ``StaleKeysError`` if the incompatible version is already in use.
        """
        if self.lake.output.keeps_keys(dimension, self._star[dimension], version):
            return
        if dimension in self._in_use:
            raise StaleKeysError(
                f"Rebuild the facts: {fact} holds other keys of {dimension}."
            )
        self._star[dimension] = version


def open_plant(spark: SparkSession, data_dir: str) -> Plant:
    """Open ``data_dir`` as a lake if it has an ``output`` layer, otherwise as a delivery."""
    if (Location(spark, data_dir) / "output").exists():
        return StoredPlant(Lake.at(spark, data_dir))
    return DeliveredPlant(Delivery(spark, data_dir))
