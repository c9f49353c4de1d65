"""Load phase: export the latest gold tables as CSV for reporting tools."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from plantlake.operators.tallies import literal_table, tally
from plantlake.plans.transform import transform
from plantlake.plant import open_plant
from plantlake.session import run_concurrently, new_scratch_path
from plantlake.sources.csv_files import CsvFormat, ExportFolder
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake, Layer

log = logging.getLogger(__name__)


def find_stale_facts(output_layer: Layer) -> list[tuple[str, str]]:
    """Return (fact, dimension) pairs whose surrogate keys were reassigned after the fact's build."""
    latest_versions = {
        table: output_layer.newest(table) for table in output_layer.tables()
    }
    return [
        (fact, dimension)
        for fact in latest_versions
        for dimension, version in output_layer.keyed_with(
            fact, latest_versions[fact]
        ).items()
        if not output_layer.keeps_keys(dimension, latest_versions[dimension], version)
    ]


def load(lake: Lake) -> dict[str, str]:
    """Export every table in the output layer and return the path of each export.

    A table with no committed version raises ``NoVersionError`` before any export is overwritten.
    """
    latest_tables = {table: lake.output.read(table) for table in lake.output.tables()}
    for fact, dimension in find_stale_facts(lake.output):
        log.error(
            "The exports of %s and %s do not fit each other; rebuild both.",
            fact,
            dimension,
        )
    return lake.exports.write_all(latest_tables)


def describe_exports(exports: ExportFolder) -> DataFrame:
    """Read back each CSV export and return its header, row count and empty field count."""
    tables = run_concurrently(exports.spark, exports.read, exports.tables())
    headers = [
        (name, f"{name}.csv", ",".join(df.columns)) for name, df in tables.items()
    ]
    ddl = "table_name string, export_name string, header string"
    counts_df = tally(exports.spark, tables, nulls=True)
    summary_df = literal_table(exports.spark, headers, ddl).join(
        counts_df, "table_name"
    )
    return summary_df.withColumnRenamed("null_cells", "empty_cells")


def export_gold_to_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Transform a delivery, export the star schema and summarize the exported files."""
    lake = Lake.at(spark, lake_dir)
    transform(lake, Delivery(spark, data_dir).find_all())
    load(lake)
    return describe_exports(lake.exports)


def csv_export_roundtrip(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None = None,
    table: str = "quality_checks",
    csv_format: CsvFormat = CsvFormat(separator=";", header=False),
) -> DataFrame:
    """Export a cleaned table in the given CSV dialect and read it back."""
    cleaned_df = open_plant(spark, data_dir).clean(table)
    exports = ExportFolder(
        spark, exports_dir or new_scratch_path(spark, "exports"), csv_format
    )
    exports.write(table, cleaned_df)
    return exports.read(table, cleaned_df.schema)
