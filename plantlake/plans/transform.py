"""The transform phase: clean raw tables into the processed layer, then build the star schema.

Each step reads the persisted output of the previous step, so cleaning is never recomputed and an
executor failure only affects the table in progress.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero
from plantlake.functions.times import CALENDAR, Period
from plantlake.operators.cleaning import CLEANERS, TableCleaner
from plantlake.operators.dimensions import SOURCED_DIMENSIONS, build_dimension
from plantlake.operators.facts import EVENT_TIMES, FACTS, GOLD_TABLES
from plantlake.operators.joins import union_by_name
from plantlake.operators.tallies import literal_table, row_to_string_array, tally
from plantlake.session import run_concurrently, range_partition
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import MONTH_PARTITION_COLUMN, Lake, Layer

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Only sensor readings are partitioned by day: they have 8x the rows of all other facts combined.
FACT_PARTITION_COLUMNS = dict.fromkeys(FACTS, MONTH_PARTITION_COLUMN) | {
    "fact_sensor_readings": "date_sk"
}


def clean_tables(
    raw_tables: Tables,
    processed: Layer,
    cleaners: Mapping[str, TableCleaner] = CLEANERS,
) -> Tables:
    """Write a cleaned version of each raw table, range-partitioning event tables by time."""

    def clean_and_write(name: str) -> DataFrame:
        df = raw_tables[name]
        time_column = EVENT_TIMES.get(name)
        if time_column in df.columns:
            df = range_partition(df, time_column)
        return processed.write(name, cleaners[name](df))

    return run_concurrently(processed.spark, clean_and_write, raw_tables)


def build_dimensions(
    silver: Tables, output: Layer, calendar: Period = CALENDAR
) -> Tables:
    """Write a new version of each dimension whose source table is available."""

    def write_dimension(name: str) -> DataFrame:
        return output.write(
            name, build_dimension(output.spark, name, silver.__getitem__, calendar)
        )

    sourced = [
        name
        for name, dimension in SOURCED_DIMENSIONS.items()
        if dimension.source in silver
    ]
    # Dimensions with generated surrogate keys are registered last but run longest, so start them first.
    names = [*reversed(sourced), "dim_date", "dim_time"]
    return run_concurrently(output.spark, write_dimension, names)


def build_facts(
    silver: Tables,
    dimensions: Tables,
    output: Layer,
    calendar: Period = CALENDAR,
    by_date: bool = True,
) -> Tables:
    """Write a new version of each fact whose source table and dimensions are all available.

    A fact with a missing dimension is skipped, since its null keys would look like unknown members.
    ``clean_tables`` already clusters events by time; they are only repartitioned if a dimension
    lookup shuffles them.
    """

    def write_fact(name: str) -> DataFrame:
        fact = FACTS[name]
        df = fact.build(silver[fact.source], dimensions.__getitem__, calendar=calendar)
        versions = {
            dimension: output.newest(dimension)
            for dimension in fact.numbered_dimensions
        }
        partition_col = FACT_PARTITION_COLUMNS[name] if by_date else None
        is_clustered = fact.keeps_layout(dimensions.__getitem__)
        return output.write(
            name,
            df,
            partition_by=partition_col,
            keyed_with=versions,
            gathered=is_clustered,
        )

    buildable = [
        name
        for name, fact in FACTS.items()
        if fact.source in silver and fact.dimensions <= dimensions.keys()
    ]
    return run_concurrently(output.spark, write_fact, buildable)


def transform(
    lake: Lake,
    raw_tables: Tables | None = None,
    *,
    cleaners: Mapping[str, TableCleaner] = CLEANERS,
    calendar: Period = CALENDAR,
    by_date: bool = True,
) -> Tables:
    """Run the transform phase and return the persisted gold tables.

    ``raw_tables`` defaults to the latest version of each table in the lake's raw layer.
    Facts are partitioned by day or month unless ``by_date`` is false.
    """
    raw_tables = lake.raw.read_all(cleaners) if raw_tables is None else raw_tables
    silver = clean_tables(raw_tables, lake.processed, cleaners)
    # Generated surrogate keys change between runs, so facts only match dimensions from the same run.
    with lake.output.together():
        dimensions = build_dimensions(silver, lake.output, calendar)
        gold = {
            **dimensions,
            **build_facts(silver, dimensions, lake.output, calendar, by_date),
        }
    if skipped := [name for name in GOLD_TABLES if name not in gold]:
        log.warning("Skipped for lack of a source: %s.", ", ".join(skipped))
    return gold


def describe_build_status(spark: SparkSession, gold: Tables) -> DataFrame:
    """Return the build status and row count of each of the 17 gold tables."""
    statuses = [(name, "built" if name in gold else "skipped") for name in GOLD_TABLES]
    status_df = literal_table(spark, statuses, "table_name string, status string")
    return status_df.join(tally(spark, gold), "table_name", "left")


def reconcile_row_counts(
    spark: SparkSession, raw_tables: Tables, silver: Tables
) -> DataFrame:
    """Say where each raw row went: a repeat, a row without an id, or the processed table.

    Only the rows without an id are compared again; all others are just counted.
    """

    def encode_null_id_rows(name: str) -> DataFrame:
        row = F.when(
            F.isnull(CLEANERS[name].id_column),
            row_to_string_array(raw_tables[name].columns),
        )
        return raw_tables[name].select(
            F.lit(name).alias("table_name"), row.alias("row")
        )

    empty_df = literal_table(spark, [], "table_name string, row array<string>")
    raw_counts = (
        union_by_name(empty_df, *map(encode_null_id_rows, raw_tables))
        .groupBy("table_name", "row")
        .count()
        .groupBy("table_name")
        .agg(F.sum("count").alias("raw_rows"), F.count("row").alias("null_id_rows"))
    )
    duplicate_count = F.col("raw_rows") - F.col("null_id_rows") - or_zero("row_count")
    return raw_counts.join(tally(spark, silver, nulls=True), "table_name").select(
        "table_name",
        "raw_rows",
        duplicate_count.alias("repeated_rows"),
        "null_id_rows",
        F.col("row_count").alias("silver_rows"),
        "null_cells",
    )


def clean_raw_to_silver(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean every table of a delivery into the processed layer and reconcile the row counts."""
    raw_tables = Delivery(spark, data_dir).find_all()
    return reconcile_row_counts(
        spark, raw_tables, clean_tables(raw_tables, Lake.at(spark, lake_dir).processed)
    )


def transform_raw_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Transform a delivery and return the row, column and null cell counts of each gold table."""
    gold = transform(Lake.at(spark, lake_dir), Delivery(spark, data_dir).find_all())
    column_counts = [(name, len(df.columns)) for name, df in gold.items()]
    return (
        tally(spark, gold, nulls=True)
        .join(
            literal_table(spark, column_counts, "table_name string, column_count int"),
            "table_name",
        )
        .select("table_name", "row_count", "column_count", "null_cells")
    )
