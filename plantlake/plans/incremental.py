"""Maintain a star schema incrementally, run by run, without full rebuilds.

All history is retained, and surrogate keys are stable once assigned. A run rewrites only the date
partitions and key blocks it affects. Every step is idempotent, so an interrupted run can simply be
reapplied.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlake.functions.measures import null_cells
from plantlake.operators.cleaning import CLEANERS
from plantlake.operators.dimensions import (
    NUMBERED_DIMENSIONS,
    SOURCED_DIMENSIONS,
    build_dimension,
)
from plantlake.operators.facts import FACTS
from plantlake.operators.tallies import literal_table
from plantlake.operators.versions import INITIAL_VERSION
from plantlake.plans.corrections import upsert_by_id
from plantlake.plans.transform import Tables
from plantlake.schemas import RAW_TABLES
from plantlake.session import run_concurrently, range_partition, new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.locations import Journal, Location
from plantlake.sources.partitioned import PartitionedTable
from plantlake.sources.payloads import Runs, UnpackedPayloads

# Fact rows store the id of their source event; dimensions are partitioned by key block.
_SOURCE_ID, _BLOCK = "source_id", "key_block"
_KEYS_PER_BLOCK, _BLOCKS = 1_000_000, 256

_NUMBERED_KEYS = {"product_sk", "alert_type_sk", "maint_type_sk", "maintenance_type_sk"}
_STATS_SCHEMA = "version string, table_name string, row_count bigint, null_cells bigint, key_sum bigint"


def _with_block_id(dimension_df: DataFrame) -> DataFrame:
    block_expr = f"pmod({dimension_df.columns[0]} div {_KEYS_PER_BLOCK}, {_BLOCKS})"
    return dimension_df.withColumn(_BLOCK, F.expr(block_expr))


def _sum_partition_stats(
    partition_stats: Collection[dict],
) -> tuple[int, int, int | None]:
    row_count, null_count = (
        sum(stats[metric] for stats in partition_stats) for metric in ("rows", "nulls")
    )
    key_sums = [stats["keys"] for stats in partition_stats if stats["keys"] is not None]
    return row_count, null_count, sum(key_sums) if key_sums else None


class IncrementalStarSchema:
    """Gold tables under one directory, with a journal of the runs applied to them.

    The journal also caches partition statistics, so they are recomputed only for changed partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)
        self._journal = Journal(self._root / "_versions")
        self._state = self._journal.latest() or {
            "schemas": {},
            "partitions": {},
            "versions": [],
        }
        self._tables = {
            name: self._open(name, StructType.fromJson(schema))
            for name, schema in self._state["schemas"].items()
        }

    @property
    def is_started(self) -> bool:
        return bool(self._state["versions"])

    def read(self, name: str) -> DataFrame:
        """Read the current state of a dimension or fact table."""
        return self._tables[name].read().drop(_SOURCE_ID, _BLOCK)

    def figures(self) -> DataFrame:
        """Return the row count, null count and sum of generated keys per table and version."""
        rows = [
            (version["name"], table, *stats)
            for version in self._state["versions"]
            for table, stats in version["figures"].items()
        ]
        return literal_table(self._root.spark, rows, _STATS_SCHEMA)

    def start(self, raw_tables: Tables) -> None:
        """Run the initial load. Tables with a missing source are permanently excluded."""
        spark = self._root.spark
        cleaned_tables = {name: CLEANERS[name](df) for name, df in raw_tables.items()}

        def create_table(name: str) -> PartitionedTable:
            if fact := FACTS.get(name):
                events_df = CLEANERS[fact.source](
                    range_partition(raw_tables[fact.source], fact.dated_by)
                )
                df = self._fact_rows(name, events_df)
                is_prepartitioned = fact.keeps_layout(self.read)
            else:
                df = _with_block_id(
                    build_dimension(spark, name, cleaned_tables.__getitem__)
                )
                is_prepartitioned = False
            table = self._open(name, df.schema)
            table.commit(
                df,
                replacing=table.folders(table.partitions),
                gathered=is_prepartitioned,
            )
            return table

        dimension_names = [
            name
            for name, spec in SOURCED_DIMENSIONS.items()
            if spec.source in cleaned_tables
        ]
        self._tables = run_concurrently(
            spark, create_table, ["dim_date", "dim_time", *dimension_names]
        )
        fact_names = [
            name
            for name, spec in FACTS.items()
            if spec.source in cleaned_tables and spec.dimensions <= {*dimension_names}
        ]
        self._tables |= run_concurrently(spark, create_table, fact_names)
        self._state["schemas"] = {
            name: table.schema.jsonValue() for name, table in self._tables.items()
        }
        self._close(INITIAL_VERSION, INITIAL_VERSION)

    def catch_up(self, payloads_df: DataFrame) -> None:
        """Apply pending runs, oldest first.

        If a run or one of its responses arrives late, all subsequent runs are replayed so that the
        latest record for each id still takes precedence.
        """
        runs = Runs(payloads_df)
        versions = self._state["versions"]
        applied_stamps = {version["stamp"] for version in versions}
        first_pending_run = next(
            (
                name
                for name, stamp in runs.stamps.items()
                if stamp not in applied_stamps
            ),
            None,
        )
        if first_pending_run is None:
            return
        pending_runs = [name for name in runs.names if name >= first_pending_run]
        versions[:] = [
            version for version in versions if version["name"] not in pending_runs
        ]
        unpacked = UnpackedPayloads(runs.responses(pending_runs))
        for run in pending_runs:
            table_names = [
                table
                for table, row_counts in unpacked.sizes.items()
                if run in row_counts
            ]
            raw_tables = {
                name: unpacked.records(name, [run]).drop("version")
                for name in table_names
            }
            self._apply(
                {
                    name: CLEANERS[name](df)
                    for name, df in raw_tables.items()
                    if name in CLEANERS
                }
            )
            self._close(run, runs.stamps[run], has_records=bool(table_names))

    def _apply(self, cleaned_tables: Tables) -> None:
        """Merge dimensions before facts, so no fact references a member that is not yet written."""
        for merge_fn, specs in (self._merge_members, SOURCED_DIMENSIONS), (
            self._merge_events,
            FACTS,
        ):
            updates = {
                name: cleaned_tables[spec.source]
                for name, spec in specs.items()
                if spec.source in cleaned_tables
            }
            table_names = updates.keys() & self._tables.keys()
            run_concurrently(self._root.spark, partial(merge_fn, updates), table_names)

    def _merge_members(self, updates: Tables, name: str) -> None:
        dimension = SOURCED_DIMENSIONS[name]
        table = self._tables[name]
        if name in NUMBERED_DIMENSIONS:
            table.append(
                _with_block_id(dimension.newcomers(updates[name], self.read(name)))
            )
        else:
            upsert_by_id(
                table, _with_block_id(dimension.build(updates[name])), dimension.key
            )

    def _merge_events(self, updates: Tables, name: str) -> None:
        upsert_by_id(
            self._tables[name], self._fact_rows(name, updates[name]), _SOURCE_ID
        )

    def _fact_rows(self, name: str, events_df: DataFrame) -> DataFrame:
        fact = FACTS[name]
        partition_stats = self._state["partitions"].get(name, {}).values()
        events_df = events_df.withColumn(
            _SOURCE_ID, F.col(RAW_TABLES[fact.source].id_column)
        )
        next_key = max((stats["last_key"] + 1 for stats in partition_stats), default=0)
        return fact.build(
            events_df, self.read, [*fact.columns, _SOURCE_ID], first_key=next_key
        )

    def _measure(self, name: str) -> dict[str, dict]:
        """Return statistics for each partition, keyed by the names of its current folders."""
        table, cached_stats = self._tables[name], self._state["partitions"].get(
            name, {}
        )
        cache_keys = {
            partition: " ".join(folders)
            for partition, folders in table.folders_by_partition().items()
        }
        if changed_partitions := {
            partition
            for partition in cache_keys
            if cache_keys[partition] not in cached_stats
        }:
            changed_df = table.read(changed_partitions)
            data_df = changed_df.drop(_SOURCE_ID, _BLOCK)
            (key_expr,) = _NUMBERED_KEYS.intersection(data_df.columns) or [
                "bigint(NULL)"
            ]
            stats_df = changed_df.groupBy(
                F.col(table.partition_by).cast("string").alias("own")
            ).agg(
                F.count("*").alias("rows"),
                F.sum(null_cells(data_df)).alias("nulls"),
                F.sum(F.expr(key_expr)).alias("keys"),
                F.max(data_df.columns[0]).alias("last_key"),
            )
            cached_stats = cached_stats | {
                cache_keys[row.own]: row.asDict() for row in stats_df.collect()
            }
        return {cache_key: cached_stats[cache_key] for cache_key in cache_keys.values()}

    def _close(self, version: str, stamp: str, has_records: bool = True) -> None:
        self._state["partitions"] = run_concurrently(
            self._root.spark, self._measure, self._tables
        )
        table_stats = {
            name: _sum_partition_stats(stats.values())
            for name, stats in self._state["partitions"].items()
        }
        entry = {
            "name": version,
            "stamp": stamp,
            "figures": table_stats if has_records else {},
        }
        self._state["versions"].append(entry)
        self._journal.append(self._state)

    def _open(self, name: str, schema: StructType) -> PartitionedTable:
        partition_by = "date_sk" if name in FACTS else _BLOCK
        return PartitionedTable(
            self._root.spark, (self._root / name).path, schema, partition_by
        )


def refresh_gold_incrementally(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge each run into a stored star schema and return table statistics as of each run."""
    delivery = Delivery(spark, data_dir)
    star_schema = IncrementalStarSchema(
        spark, target_dir or new_scratch_path(spark, "star")
    )
    if not star_schema.is_started:
        star_schema.start(delivery.find_all())
    star_schema.catch_up(delivery.payloads())
    return star_schema.figures()
