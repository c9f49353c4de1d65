"""Test incremental star schema loads against equivalent SQL on DuckDB tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from unittest.mock import Mock

import pytest

from plantlake.operators.dimensions import (
    DIMENSION_NAMES,
    MASTER_DIMENSIONS,
    NUMBERED_DIMENSIONS,
)
from plantlake.operators.facts import FACTS, GOLD_TABLES
from plantlake.plans.incremental import (
    IncrementalStarSchema,
    refresh_gold_incrementally,
)
from plantlake.schemas import API_ONLY_TABLES, RAW_TABLES
from plantlake.twin_sql import get_reference_sql
from tests.comparing import query_duckdb, assert_same_rows, connect_duckdb, collect_rows
from tests.deliveries import body, get_file_mtimes, make_df, responses

NUMBERED_KEYS = ("product_sk", "alert_type_sk", "maint_type_sk", "maintenance_type_sk")


class ReferenceStarSchema:
    """DuckDB reference that joins each batch of facts to the dimension snapshot from its run."""

    def __init__(self, data_dir: str) -> None:
        self.sql = connect_duckdb(data_dir).execute
        self.steps = ["initial"]
        self.sql("CREATE SCHEMA initial")
        for name in DIMENSION_NAMES:
            self.sql(f"CREATE TABLE initial.{name} AS {get_reference_sql(name)}")
        for table in RAW_TABLES:
            self.sql(
                f"CREATE TABLE all_{table} AS {get_reference_sql(f'delivered_{table}')}"
            )
        for fact in FACTS.values():
            self.sql(f"CREATE TABLE initial.{fact.source} AS FROM main.{fact.source}")

    def apply(self, version: str) -> None:
        previous_step = self.steps[-1]
        step = f"run_{version}"
        self.sql(f"CREATE SCHEMA {step}; USE {step}")
        for table in RAW_TABLES:
            name = f"newest_{table}" if table in API_ONLY_TABLES else table
            records_query = f"SELECT * EXCLUDE (run_at, version) FROM main.all_{table}"
            self.sql(
                f"CREATE TABLE {name} AS {records_query} WHERE version = '{version}'"
            )
        for name in DIMENSION_NAMES:
            self.sql(f"CREATE TABLE {name} AS FROM {previous_step}.{name}")
            self.sql(
                f"CREATE OR REPLACE TABLE sent AS {get_reference_sql(name, ['newest_shifts'])}"
            )
            if dim := MASTER_DIMENSIONS.get(name):
                self.sql(
                    f"DELETE FROM {name} WHERE {dim.key} IN (SELECT {dim.key} FROM sent)"
                )
                self.sql(f"INSERT INTO {name} FROM sent")
            elif dim := NUMBERED_DIMENSIONS.get(name):
                conditions = (
                    f"d.{c} IS NOT DISTINCT FROM sent.{c}" for c in dim.members.values()
                )
                key_expr = f"(SELECT count(*) FROM {name}) + row_number() OVER (ORDER BY {dim.key})"
                self.sql(
                    f"""INSERT INTO {name} SELECT * REPLACE ({key_expr} AS {dim.key}) FROM sent
                    WHERE NOT EXISTS (FROM {name} d WHERE {" AND ".join(conditions)})"""
                )
        for earlier_step in self.steps:
            for table in (RAW_TABLES[fact.source] for fact in FACTS.values()):
                id_filter = f"{table.id_column} IN (SELECT {table.id_column} FROM {step}.{table.name})"
                self.sql(f"DELETE FROM {earlier_step}.{table.name} WHERE {id_filter}")
        self.steps.append(step)

    def figures(self, version: str) -> Iterator[tuple]:
        for name in GOLD_TABLES:
            rows = []
            for step in self.steps if name in FACTS else self.steps[-1:]:
                query = (
                    get_reference_sql(name, DIMENSION_NAMES)
                    if name in FACTS
                    else f"FROM {name}"
                )
                cursor = self.sql(f"USE {step}; {query}")
                columns = [column for column, *_ in cursor.description]
                rows += [dict(zip(columns, row)) for row in cursor.fetchall()]
            surrogate_keys = [
                row[key] for row in rows for key in NUMBERED_KEYS if row.get(key)
            ]
            null_count = sum(value is None for row in rows for value in row.values())
            yield version, name, len(rows), null_count, sum(surrogate_keys) or None


def test_incremental_refresh_matches_reference_stats_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    reference = ReferenceStarSchema(awkward_dir)
    expected = list(reference.figures("initial"))
    for (version,) in query_duckdb(
        awkward_dir, "SELECT DISTINCT version FROM payload_records ORDER BY 1"
    ):
        reference.apply(version)
        expected += reference.figures(version)
    assert_same_rows(
        refresh_gold_incrementally(spark, awkward_dir, str(tmp_path)), expected
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        refresh_gold_incrementally(spark, awkward_dir, str(tmp_path)), expected
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    keys = collect_rows(
        IncrementalStarSchema(spark, str(tmp_path))
        .read("fact_alerts")
        .select("alert_sk")
    )
    assert len(set(keys)) == len(keys)


def test_surrogate_keys_are_stable_after_failure_and_late_arriving_run(
    spark, tmp_path, monkeypatch
):
    def make_alert(alert_id: int, label: str) -> dict:
        return dict(alert_id=alert_id, alert_type=label, severity=label)

    def make_payloads_df(*days: int):
        alerts_by_day = {
            7: [make_alert(2, "b"), make_alert(3, "b")],
            8: [make_alert(2, "a")],
        }
        payloads = responses(
            {datetime(2025, 4, day): [body(alerts=alerts_by_day[day])] for day in days}
        )
        return make_df(spark, "api_payloads", payloads)

    raw_tables = dict(
        alerts=[make_alert(1, "z")], sensors=[], machines=[], production_lines=[]
    )
    IncrementalStarSchema(spark, str(tmp_path)).start(
        {t: make_df(spark, t, rows) for t, rows in raw_tables.items()}
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(IncrementalStarSchema, "_merge_events", Mock(side_effect=OSError))
        IncrementalStarSchema(spark, str(tmp_path)).catch_up(make_payloads_df(8))
    IncrementalStarSchema(spark, str(tmp_path)).catch_up(make_payloads_df(8))
    IncrementalStarSchema(spark, str(tmp_path)).catch_up(make_payloads_df(8, 7))

    star_schema = IncrementalStarSchema(spark, str(tmp_path))
    dim_df = star_schema.read("dim_alert_type").select(
        "alert_type_sk", "severity_level"
    )
    assert_same_rows(dim_df, [(1, "z"), (2, "a"), (3, "b")])
    assert_same_rows(
        star_schema.read("fact_alerts").select(dim_df.columns), collect_rows(dim_df)
    )
