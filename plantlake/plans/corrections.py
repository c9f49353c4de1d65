"""Apply late-arriving corrections to stored tables and track change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import present
from plantlake.operators.cleaning import CLEANERS
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.versions import (
    with_initial_version,
    get_latest_by_key,
    build_scd2_history,
)
from plantlake.schemas import RAW_TABLES
from plantlake.session import materialize, new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.keyed import KeyedTable
from plantlake.sources.layers import Layer
from plantlake.sources.partitioned import PartitionedTable, build_id_range_filter
from plantlake.sources.payloads import Runs, get_latest_records, table_records

# For duplicates of an alert within one delivery, keep the row furthest along in its lifecycle.
_ALERT_TIEBREAK_COLUMNS = ("resolved_at", "acknowledged_at")


def upsert_by_id(table: PartitionedTable, updates_df: DataFrame, key: str) -> None:
    """Upsert ``updates_df``, replacing all existing rows with matching ids and inserting new ids.

    A correction can move a row to another date, so both its old and new partitions are rewritten.
    For all other partitions, only the id column is scanned, and only in files whose id ranges
    overlap the updates.
    """
    updates_df = materialize(updates_df, "delivered")
    ids_df = updates_df.select(key).distinct()
    id_ranges = table.id_spans(updates_df, key)
    candidates_df = table.read(table.partitions - id_ranges.keys()).filter(
        build_id_range_filter(key, id_ranges.values())
    )
    affected_partitions = id_ranges.keys() | table.partitions_hit_by(
        lookup(candidates_df, ids_df, key, how="left_semi")
    )
    unchanged_df = lookup(table.read(affected_partitions), ids_df, key, how="left_anti")
    table.commit(
        union_by_name(unchanged_df, updates_df),
        replacing=table.folders(affected_partitions),
    )


def reprocess_production_days(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the latest production output and return totals by date partition and version."""
    source = RAW_TABLES["production_output"]
    delivery = Delivery(spark, data_dir)
    clean = CLEANERS[source.name]
    path = target_dir or new_scratch_path(spark, "production")
    table = PartitionedTable(
        spark, path, f"{source.ddl}, version string", "production_date"
    )
    if table.revision == 0:
        table.commit(with_initial_version(clean(delivery.table(source.name))))
    corrections_df = get_latest_records(delivery.payloads(), source.name)
    if corrections_df is not None:
        upsert_by_id(table, clean(corrections_df), source.id_column)
    return (
        table.read()
        .groupBy("production_date", "version")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("units_produced").alias("units_produced"),
            F.sum("units_defective").alias("units_defective"),
        )
    )


def open_current_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of the latest record per alert. Input rows must be cleaned and versioned."""
    ddl = f"{RAW_TABLES['alerts'].ddl}, alert_status string, version string"
    return KeyedTable(
        spark,
        path,
        ddl,
        "alert_id",
        lambda df: get_latest_by_key(df, "alert_id", _ALERT_TIEBREAK_COLUMNS),
    )


def merge_runs(table: KeyedTable, payloads_df: DataFrame, source_table: str) -> None:
    """Upsert the cleaned ``source_table`` records from each run that is new or has new responses.

    The latest version takes precedence regardless of merge order, so all pending runs are batched
    into a single rewrite.
    """
    runs = Runs(payloads_df)
    merged_stamps = set(table.stored.note or ())
    if pending_runs := [
        run for run, stamp in runs.stamps.items() if stamp not in merged_stamps
    ]:
        records_df = table_records(runs.responses(pending_runs), source_table).drop(
            "run_at"
        )
        table.upsert(
            CLEANERS[source_table](records_df),
            note=sorted(merged_stamps.union(runs.stamps.values())),
        )


def upsert_alerts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Initialize the current alerts table from the exported alerts, then upsert each run."""
    delivery = Delivery(spark, data_dir)
    table = open_current_alerts(spark, target_dir or new_scratch_path(spark, "alerts"))
    if table.stored.revision == 0:
        table.upsert(with_initial_version(CLEANERS["alerts"](delivery.table("alerts"))))
    merge_runs(table, delivery.payloads(), "alerts")
    return table.read()


def machine_version_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each machine's line assignment and active status."""
    snapshots_df = table_records(Delivery(spark, data_dir).payloads(), "machines")
    history_df = build_scd2_history(
        snapshots_df.filter(present("machine_id")),
        "machine_id",
        "run_at",
        ["line_id", "is_active"],
    )
    history_layer = Layer(spark, target_dir or new_scratch_path(spark, "histories"))
    return history_layer.write("machine_history", history_df)
