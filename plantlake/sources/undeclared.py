"""Store source tables that have no declared schema, inferring their column types.

Table and field names are arbitrary strings, and their number is unbounded. All such tables in a run
therefore share one version in the raw layer, written by a single job and partitioned by a hash of
the table name. Each field gets its own Parquet column, named by type and index (``double_0``). An
extra partition in the same version holds the catalogue that maps fields to columns.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.json_values import extract_fields
from plantlake.functions.measures import present
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.tallies import literal_table
from plantlake.session import materialize
from plantlake.sources.layers import Layer, NoVersionError

# Maps each supported field type to the Spark type it is stored as.
COLUMN_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
    "json": "string",
}

_TABLES_NAME = "tables"
_CATALOGUE_NAME = "columns"
_VERSION_KEYS = ["version", "table_name"]
_RECORD_SCHEMA = "version string, table_name string, record_no bigint"


def _infer_column_type() -> Column:
    """Build an aggregate that infers the narrowest type that fits all values of a field."""
    min_type, max_type = F.min("kind"), F.max("kind")
    all_numeric = F.bool_and(F.col("kind").isin("bigint", "double"))
    uniform_type = F.when(min_type.isNull(), "string").when(
        min_type == max_type, min_type
    )
    return uniform_type.when(all_numeric, "double").otherwise("json")


def _pivot_fields(fields: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Pivot to one row per record, with each field in the column assigned by the catalogue."""
    column_counts = catalogue.groupBy("column_type").agg(F.max("number") + 1).collect()
    json_array = F.to_json(F.array("value"))
    needs_quotes = (F.col("column_type") == "json") & (F.col("kind") == "string")
    quoted_value = F.when(
        needs_quotes, F.substring(json_array, 2, F.length(json_array) - 2)
    )
    physical_name = F.concat("column_type", F.lit("_"), "number")
    entry = F.when(present("slot"), F.struct("slot", "value"))
    records = (
        lookup(fields, catalogue, *_VERSION_KEYS, "column_name")
        .repartition("record_no")
        .groupBy(*_VERSION_KEYS, "record_no", physical_name.alias("slot"))
        # If a record has a duplicate field, keep the last occurrence.
        .agg(
            F.max_by(quoted_value.otherwise(F.col("value")), "position").alias("value")
        )
        .groupBy(*_VERSION_KEYS, "record_no")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("fields"))
    )
    columns = (
        f"CAST(fields['{column_type}_{index}'] AS {COLUMN_TYPES[column_type]}) AS {column_type}_{index}"
        for column_type, count in sorted(column_counts)
        for index in range(count)
    )
    return records.selectExpr(*_VERSION_KEYS, "record_no", *columns)


def _restore_field_names(stored_df: DataFrame, folder: str) -> DataFrame:
    """Return one table's records with the columns renamed to their original field names."""
    fields = (
        stored_df.filter(F.col("folder") == _CATALOGUE_NAME)
        .orderBy("column_name")
        .collect()
    )
    columns = (
        F.col(f"{row.column_type}_{row.number}").alias(row.column_name)
        for row in fields
    )
    return stored_df.filter(F.col("folder") == folder).select(*columns)


def _unpivot_to_cells(stored_df: DataFrame) -> DataFrame:
    """Unpivot a version to one row per record and column, with a ``<type>_value`` per type."""

    def build_value_column(column_type: str) -> Column:
        values = F.array(
            *(name for name in stored_df.columns if name.startswith(f"{column_type}_"))
        )
        cell_value = F.get(values.cast(f"array<{COLUMN_TYPES[column_type]}>"), "number")
        return F.when(F.col("column_type") == column_type, cell_value).alias(
            f"{column_type}_value"
        )

    catalogue_columns = ("column_name", "column_type", "number")
    catalogue = stored_df.filter(F.col("folder") == _CATALOGUE_NAME).select(
        "table_name", *catalogue_columns
    )
    records = stored_df.filter(F.col("folder") != _CATALOGUE_NAME).drop(
        *catalogue_columns
    )
    return lookup(records, catalogue, "table_name", how="inner").select(
        *_VERSION_KEYS,
        "record_no",
        "column_name",
        "column_type",
        *map(build_value_column, COLUMN_TYPES),
    )


class UndeclaredTables:
    """Reads and writes the undeclared tables of a raw layer."""

    def __init__(self, raw: Layer) -> None:
        self._layer = Layer(raw.spark, (raw.root / "_undeclared").path)

    def versions(self) -> list[str]:
        """Return the versions that contain any undeclared table, oldest first."""
        return self._layer.versions(_TABLES_NAME)

    def has(self, version: str) -> bool:
        return self._layer.has(_TABLES_NAME, version)

    def write(self, records: DataFrame, versions: list[str]) -> None:
        """Write new ``versions`` from rows of version, table_name and ``record`` as JSON text."""
        numbered_df = records.withColumn("record_no", F.monotonically_increasing_id())
        exploded_field = F.posexplode_outer(extract_fields(F.col("record"))).alias(
            "position", "field"
        )
        fields = numbered_df.select(*_VERSION_KEYS, "record_no", exploded_field).select(
            "*", "field.*"
        )
        fields = fields.drop("field").withColumnRenamed("name", "column_name")
        fields = materialize(fields, "fields")

        type_window = Window.partitionBy(*_VERSION_KEYS, "column_type").orderBy(
            "column_name"
        )
        catalogue = (
            fields.filter(present("column_name"))
            .groupBy(*_VERSION_KEYS, "column_name")
            .agg(_infer_column_type().alias("column_type"))
            .withColumn("number", F.row_number().over(type_window) - 1)
        )
        catalogue = materialize(catalogue, "columns")
        output_df = union_by_name(
            _pivot_fields(fields, catalogue).withColumn(
                "folder", F.sha2("table_name", 256)
            ),
            catalogue.withColumn("folder", F.lit(_CATALOGUE_NAME)),
        )
        rebalanced_df = output_df.hint("rebalance", "version", "folder")
        self._layer.write_versions(_TABLES_NAME, rebalanced_df, versions, "folder")

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read one version of a table (the latest by default), with a column for each field."""
        folder = hashlib.sha256(table.encode()).hexdigest()
        for candidate in reversed(self.versions()):
            partition_dir = (
                self._layer.folder(_TABLES_NAME, candidate) / f"folder={folder}"
            )
            if version in (None, candidate) and partition_dir.exists():
                return _restore_field_names(
                    self._stored(candidate).filter(F.col("table_name") == table), folder
                )
        raise NoVersionError(
            f"Table {table!r} has no such data in {self._layer.root.path}."
        )

    def records(self) -> DataFrame:
        """Return the version, table_name and record_no of every stored record."""
        empty_df = literal_table(self._layer.spark, [], _RECORD_SCHEMA)
        version_dfs = (
            self._stored(version).select(empty_df.columns)
            for version in self.versions()
        )
        return union_by_name(empty_df, *version_dfs).filter(present("record_no"))

    def cells(self) -> DataFrame:
        """Return one row per stored value across all tables, with its record, column and type."""
        value_columns = (
            f"{column_type}_value {spark_type}"
            for column_type, spark_type in COLUMN_TYPES.items()
        )
        ddl = ", ".join(
            [_RECORD_SCHEMA, "column_name string, column_type string", *value_columns]
        )
        version_dfs = (
            _unpivot_to_cells(self._stored(version)) for version in self.versions()
        )
        return union_by_name(literal_table(self._layer.spark, [], ddl), *version_dfs)

    def _stored(self, version: str) -> DataFrame:
        return self._layer.read(_TABLES_NAME, version).withColumn(
            "version", F.lit(version)
        )
