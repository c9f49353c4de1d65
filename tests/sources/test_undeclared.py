"""Tests for tables without a declared schema, using synthetic API responses."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from plantlake.plans.extract import land_unknown_tables
from plantlake.sources.layers import Lake, NoVersionError
from plantlake.sources.undeclared import COLUMN_TYPES, UndeclaredTables
from tests.comparing import query_duckdb, assert_same_rows, collect_rows
from tests.deliveries import body, write_delivery, get_file_mtimes, responses

MONDAY = datetime(2025, 4, 7)
TUESDAY = datetime(2025, 4, 8)
LONG_NAME = "表/." * 100

# Field name -> (value in first record, value in second record, expected inferred type).
FIELDS = {
    "a": (1, -(2**63), "bigint"),
    "A": (1, 2.0, "double"),
    "a.b `c`": (1, 2**63, "double"),
    "": (True, None, "boolean"),
    LONG_NAME: ("5", "Ü😀", "string"),
    "record_no": (None, None, "string"),
    "mixed": ('say "5"\n', 5, "json"),
    "flag": (0, False, "json"),
    "nested": ({"k": ["é", 1.5]}, [], "json"),
}


def test_infers_column_types_for_arbitrary_field_names(spark, tmp_path):
    records = [{name: field[i] for name, field in FIELDS.items()} for i in (0, 1)]
    runs = {
        MONDAY: [
            body(**{LONG_NAME: [record], "shifts": [{}]}) for record in [*records, {}]
        ],
        TUESDAY: ['{"tables": {"Shifts": [{"a": "x", "a": "y"}], "bare": [{}]}}'],
    }
    data_dir = write_delivery(tmp_path / "in", api_payloads=responses(runs))
    lake_dir = str(tmp_path / "l")
    cells = collect_rows(land_unknown_tables(spark, data_dir, lake_dir))
    assert len(cells) == 3 * len(FIELDS) + 1
    actual_records: dict[int, dict] = {}
    for _, table, record_no, column, column_type, *values in cells:
        values = dict(zip(COLUMN_TYPES, values))
        value = values.pop(column_type)
        assert set(values.values()) == {None}
        if table == LONG_NAME:
            assert column_type == FIELDS[column][-1]
            value = json.loads(value or "null") if column_type == "json" else value
            actual_records.setdefault(record_no, {})[column] = value
    assert all(
        record in actual_records.values()
        for record in [*records, dict.fromkeys(FIELDS)]
    )

    tables = UndeclaredTables(Lake.at(spark, lake_dir).raw)
    mtimes_before = get_file_mtimes(lake_dir)
    expected_dtypes = {name: COLUMN_TYPES[field[-1]] for name, field in FIELDS.items()}
    assert dict(tables.read(LONG_NAME).dtypes) == expected_dtypes
    assert collect_rows(
        land_unknown_tables(spark, data_dir, lake_dir, table="Shifts")
    ) == [("y",)]
    assert get_file_mtimes(lake_dir) == mtimes_before
    with pytest.raises(NoVersionError):
        tables.read("Shifts", "20250407T000000")


def test_spark_job_count_does_not_grow_with_table_count(spark, tmp_path):
    def count_spark_jobs(num_tables: int) -> int:
        runs = {MONDAY: [body(**{f"t{n}": [{f"f{n}": n}] for n in range(num_tables)})]}
        data_dir = write_delivery(
            tmp_path / str(num_tables), api_payloads=responses(runs)
        )
        last_job_id = max(
            spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1
        )
        assert land_unknown_tables(spark, data_dir).count() == num_tables
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup()) - last_job_id

    assert count_spark_jobs(40) <= count_spark_jobs(2) + 4


def test_lands_all_undeclared_records_in_sample(spark, sample_dir, empty_dir):
    cells_df = land_unknown_tables(spark, sample_dir)
    landed_df = cells_df.select("version", "table_name", "record_no").distinct()
    expected_sql = """SELECT version, table_name, count(*) FROM payload_records
        WHERE table_name NOT IN (SELECT table_name FROM clean_raw_to_silver) GROUP BY ALL"""
    assert_same_rows(
        landed_df.groupBy("version", "table_name").count(),
        query_duckdb(sample_dir, expected_sql),
    )
    assert land_unknown_tables(spark, empty_dir).dtypes == cells_df.dtypes
