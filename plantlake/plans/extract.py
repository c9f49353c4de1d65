"""Extract phase: land API responses as versioned tables in the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present
from plantlake.operators.joins import union_by_name
from plantlake.operators.tallies import literal_table
from plantlake.schemas import RAW_TABLES
from plantlake.session import run_concurrently
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake, Layer
from plantlake.sources.payloads import UNDECLARED, Runs, UnpackedPayloads, version_name
from plantlake.sources.undeclared import UndeclaredTables

log = logging.getLogger(__name__)


class NoRecordsError(ValueError):
    """Raised when the responses contain no records for any table."""


class LateRecordsError(ValueError):
    """Raised when a run has late-arriving records that are missing from its landed versions."""


@dataclass(frozen=True)
class ExtractionResult:
    """Result of an extraction: versions landed per table, failed runs (no records), and incomplete
    runs (late-arriving records missing from previously landed versions)."""

    landed: dict[str, list[str]]
    failed_runs: list[str]
    incomplete_runs: list[str]


def extract(
    payloads_df: DataFrame, raw_layer: Layer, table_names: Collection[str] | None = None
) -> ExtractionResult:
    """Land each run as a new version of its tables, optionally limited to ``table_names``.

    Records are not cleaned, and landing is idempotent. A run is marked complete once all its tables
    have landed, and is reparsed only if more of its responses arrive. Any missing versions are then
    written. Versions are immutable, so a run with late records for an existing version is reported
    as incomplete from then on.
    """
    marker_dir = raw_layer.root / "_landed_runs"
    undeclared_tables = UndeclaredTables(raw_layer)
    runs = Runs(payloads_df)
    landed_stamps = set(marker_dir.names())
    pending_runs = [
        run for run, stamp in runs.stamps.items() if stamp not in landed_stamps
    ]
    if not pending_runs:
        return ExtractionResult({}, [], [])
    unpacked = UnpackedPayloads(runs.responses(pending_runs), table_names)

    def count_stored_rows(table: str, version: str) -> int:
        if table == UNDECLARED:
            return (
                undeclared_tables.records().filter(F.col("version") == version).count()
            )
        return raw_layer.read(table, version).count()

    def land_table(table: str) -> tuple[list[str], list[str]]:
        row_counts = unpacked.sizes[table]
        has_version = (
            undeclared_tables.has
            if table == UNDECLARED
            else partial(raw_layer.has, table)
        )
        missing_versions = [
            version for version in row_counts if not has_version(version)
        ]
        if missing_versions:
            write_versions = (
                undeclared_tables.write
                if table == UNDECLARED
                else partial(raw_layer.write_versions, table)
            )
            write_versions(unpacked.records(table, missing_versions), missing_versions)
        existing_versions = row_counts.keys() - missing_versions
        return missing_versions, [
            name
            for name in existing_versions
            if count_stored_rows(table, name) < row_counts[name]
        ]

    # Undeclared tables need the most steps but sort last, so reverse the order to start them first.
    results = dict(
        sorted(
            run_concurrently(
                raw_layer.spark, land_table, reversed(unpacked.sizes)
            ).items()
        )
    )
    landed_versions = {
        table: versions for table, (versions, _) in results.items() if versions
    }
    incomplete_runs = sorted(
        {
            run
            for _, incomplete_versions in results.values()
            for run in incomplete_versions
        }
    )
    failed_runs = sorted(set(pending_runs).difference(*unpacked.sizes.values()))
    for run in pending_runs:
        if run in incomplete_runs:
            log.error(
                "Run %s has late records that its versions lack. Fetch a new run.", run
            )
        elif table_names is None and run in failed_runs:
            log.warning("Run %s delivered no records.", run)
        elif table_names is None:
            marker_dir.publish_text(runs.stamps[run], "")
    return ExtractionResult(landed_versions, failed_runs, incomplete_runs)


def extract_or_fail(payloads_df: DataFrame, raw_layer: Layer) -> ExtractionResult:
    """Run ``extract`` and raise ``NoRecordsError`` if the raw layer is still empty afterwards."""
    result = extract(payloads_df, raw_layer)
    if not raw_layer.tables() and not UndeclaredTables(raw_layer).versions():
        raise NoRecordsError("No response holds a record of any table.")
    return result


def extract_payloads_to_raw(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the extract phase and report each landed version's row count and any failed runs.

    If a run received more records after it landed, its versions have the status ``incomplete``.
    """
    payloads_df = Delivery(spark, data_dir).payloads()
    raw_layer = Lake.at(spark, lake_dir).raw
    is_incomplete = F.col("version").isin(
        extract(payloads_df, raw_layer).incomplete_runs
    )

    history_dfs = (
        raw_layer.read_history(table).select(
            "version", F.lit(table).alias("table_name")
        )
        for table in raw_layer.tables()
        if raw_layer.newest(table)
    )
    records_df = union_by_name(UndeclaredTables(raw_layer).records(), *history_dfs)
    counts_df = records_df.groupBy("version", "table_name").count()
    status = (
        F.when(is_incomplete, "incomplete")
        .when(present("count"), "landed")
        .otherwise("failed")
    )
    runs_df = payloads_df.select(version_name()).distinct()
    return runs_df.join(counts_df, "version", "left").select(
        "version",
        "table_name",
        or_zero("count").alias("row_count"),
        status.alias("status"),
    )


def _land_complete_versions(
    spark: SparkSession, data_dir: str, lake_dir: str | None, *table_names: str
) -> Layer:
    """Land the given tables, raising on incomplete versions for jobs that cannot report them."""
    raw_layer = Lake.at(spark, lake_dir).raw
    if incomplete_runs := extract(
        Delivery(spark, data_dir).payloads(), raw_layer, table_names
    ).incomplete_runs:
        raise LateRecordsError(
            f"Landed before all their responses had come: {', '.join(incomplete_runs)}."
        )
    return raw_layer


def land_typed_readings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land only the sensor readings of each run and return the stored rows with their version."""
    table = RAW_TABLES["sensor_readings"]
    raw_layer = _land_complete_versions(spark, data_dir, lake_dir, table.name)
    if not raw_layer.newest(table.name):
        return literal_table(spark, [], f"version string, {table.ddl}")
    return raw_layer.read_history(table.name)


def land_unknown_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Land tables that have no declared schema, storing their fields as typed columns.

    Return one row per stored value or, if ``table`` is given, its latest version as stored.
    """
    undeclared_tables = UndeclaredTables(
        _land_complete_versions(spark, data_dir, lake_dir, UNDECLARED)
    )
    return undeclared_tables.cells() if table is None else undeclared_tables.read(table)


def describe_latest_versions(raw_layer: Layer) -> DataFrame:
    """Return row counts and id ranges for each declared table, reading only its latest version."""
    versions_by_table = {table: raw_layer.versions(table) for table in RAW_TABLES}
    version_rows = [
        (table, len(versions), versions[-1])
        for table, versions in versions_by_table.items()
        if versions
    ]
    ddl = "table_name string, version_count bigint, version string"
    id_dfs = (
        raw_layer.read(table, latest_version).select(
            F.lit(table).alias("table_name"),
            F.col(RAW_TABLES[table].id_column).alias("id"),
        )
        for table, _, latest_version in version_rows
    )
    stats_df = (
        union_by_name(
            literal_table(raw_layer.spark, [], "table_name string, id bigint"), *id_dfs
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    summary_df = literal_table(raw_layer.spark, version_rows, ddl).join(
        stats_df, "table_name", "left"
    )
    return summary_df.fillna(0, ["row_count", "distinct_ids"])


def read_latest_versions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land every delivered version of the declared tables and summarize the latest of each."""
    return describe_latest_versions(
        _land_complete_versions(spark, data_dir, lake_dir, *RAW_TABLES)
    )
