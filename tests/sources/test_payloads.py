"""Tests for parsing typed records from synthetic API responses, both valid and malformed."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from plantlake.functions.times import readable_time
from plantlake.sources.current import CurrentTables
from plantlake.sources.delivery import Delivery
from plantlake.sources.payloads import (
    UnpackedPayloads,
    get_latest_records,
    table_records,
)
from plantlake.sources.response_files import read_response_files
from tests.comparing import assert_same_rows, collect_rows
from tests.deliveries import (
    INVALID_TIMESTAMPS,
    body,
    write_delivery,
    make_df,
    responses,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 4, day, 0, 0, 7) for day in (7, 8, 9))


def unpacked_records(payloads, table: str):
    unpacked = UnpackedPayloads(payloads)
    return unpacked.records(table, unpacked.versions[table])


@pytest.fixture(params=[table_records, unpacked_records])
def records(spark, request):
    """Return a reader that treats each body as one run, using single- or multi-table parsing."""

    def read_records(table: str, *bodies: str | None):
        runs = {MONDAY + timedelta(seconds=i): [text] for i, text in enumerate(bodies)}
        return request.param(make_df(spark, "api_payloads", responses(runs)), table)

    return read_records


def test_body_must_be_a_single_valid_json_object(records):
    valid = body(shifts=[{"shift_id": 1}])
    malformed = [
        None,
        "",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [
        valid + "]",
        valid + ",1",
        '{"tables": [{"shifts": [{"shift_id": 1}]}]}',
    ]
    malformed += [valid + ',{"_end_of_text":true}']
    assert records("shifts", f"\n {valid}\n", *malformed).count() == 1


def test_corrupted_body_parsing_matches_strict_json_parser(records):
    valid = '{"a": [1.5, "x"], "tables": {"b": [true], "shifts": [{"shift_id": 1}, {}]}, "c": null}'
    corrupted = [valid[:pos] for pos in range(len(valid))]
    for pos, char in product(range(len(valid)), ["", *'"{}[],:0x\\\n']):
        corrupted += [
            valid[:pos] + char + valid[pos + 1 :],
            valid[:pos] + char + valid[pos:],
        ]

    def count_records(text: str) -> int:
        try:
            return sum(
                isinstance(record, dict)
                for record in json.loads(text)["tables"]["shifts"]
            )
        except (ValueError, KeyError, TypeError):
            return 0

    def get_body(version: str) -> str:
        return corrupted[(datetime.fromisoformat(version) - MONDAY).seconds]

    version_counts = collect_rows(
        records("shifts", *corrupted).groupBy("version").count()
    )
    counts_by_body = {get_body(version): count for version, count in version_counts}
    assert counts_by_body == {
        text: count_records(text) for text in corrupted if count_records(text)
    }


def test_type_mismatch_nulls_only_the_affected_field(records):
    readings = [
        {
            "reading_id": 1,
            "value": "overrange",
            "unit": 5,
            "is_anomaly": 1,
            "quality_score": 9,
        },
        {
            "reading_id": 2,
            "value": 3,
            "unit": "rpm",
            "is_anomaly": True,
            "quality_score": 1.5,
        },
        {
            "reading_id": 2**63,
            "value": "NaN",
            "unit": {},
            "is_anomaly": "true",
            "extra": 1,
        },
    ]
    parsed_df = records(
        "sensor_readings", body(sensor_readings=[*readings, 7, None, []])
    )
    assert_same_rows(
        parsed_df.select("reading_id", "value", "unit", "is_anomaly", "quality_score"),
        [(1, None, None, None, 9), (2, 3.0, "rpm", True, None), (None,) * 5],
    )


def test_string_values_are_preserved_without_coercion(records):
    names = ["5", "-1.5e3", "true", "null", "[1]", '{"a": 1}', "Mañana 😀", "", 'a"\\']
    shifts = [{"shift_name": name} for name in names]
    unescaped = json.dumps({"tables": {"shifts": shifts}}, ensure_ascii=False)
    parsed_df = records("shifts", body(shifts=shifts), unescaped).select("shift_name")
    assert_same_rows(parsed_df, [(name,) for name in names] * 2)


def test_double_encoded_json_is_not_parsed_as_array_or_record(records):
    quoted = [
        body(shifts='[{"shift_id": 1}]'),
        body(shifts=['{"shift_id": 2}', {"shift_id": 3}]),
    ]
    escaped = [
        text.replace('"[', r'"\u005B').replace('"{', r'"\u007b') for text in quoted
    ]
    assert_same_rows(
        records("shifts", *quoted, *escaped).select("shift_id"), [(3,), (3,)]
    )


def test_dates_must_be_valid_and_in_full_iso_format(records):
    raw_dates = [
        "2025-01-02",
        "2025-1-2",
        "2025-02-30",
        "2025-01-02 10:00:00",
        "2025",
        20250102,
    ]
    parsed_df = records(
        "operators", body(operators=[{"hire_date": value} for value in raw_dates])
    )
    assert_same_rows(
        parsed_df.select("hire_date"), [(date(2025, 1, 2),)] + [(None,)] * 5
    )


def test_only_source_timestamp_formats_are_parsed(spark):
    valid_timestamps = {
        "2025-01-03 10:00:00": datetime(2025, 1, 3, 10),
        "2025-01-03T10:00:00Z": datetime(2025, 1, 3, 10),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2036-01-03 10:00:00.000001": datetime(2036, 1, 3, 10, 0, 0, 1),
    }
    expected = valid_timestamps | dict.fromkeys(INVALID_TIMESTAMPS)
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", readable_time("text")))) == expected


def test_latest_version_skips_runs_without_records_for_table(spark):
    runs = {
        MONDAY: [body(shifts=[{"shift_id": 1}])],
        TUESDAY: [body(shifts=[{"shift_id": 2}]), body(shifts=[{"shift_id": 3}])],
        WEDNESDAY: [body(shifts=[], defects=[{"defect_id": 1}])],
    }
    payloads = make_df(spark, "api_payloads", responses(runs))
    latest_df = get_latest_records(payloads, "shifts").select("version", "shift_id")
    assert_same_rows(latest_df, [("20250408T000007", 2), ("20250408T000007", 3)])
    assert get_latest_records(payloads, "operators") is None


def test_current_tables_upsert_api_runs_into_export(spark, tmp_path):
    def make_machines(line_id: int, *machine_ids: int) -> list[dict]:
        return [
            dict(machine_id=machine_id, line_id=line_id) for machine_id in machine_ids
        ]

    runs = {
        MONDAY: [body(machines=make_machines(20, 2, 3))],
        TUESDAY: [body(machines=make_machines(5, 3))],
    }
    data_dir = write_delivery(
        tmp_path, machines=make_machines(10, 1, 2), api_payloads=responses(runs)
    )
    current = CurrentTables(Delivery(spark, data_dir), ["machines"])

    def get_line_by_machine(machines_df) -> dict:
        return dict(collect_rows(machines_df.select("machine_id", "line_id")))

    assert get_line_by_machine(current.updated("machines")) == {1: 10, 2: 20, 3: 5}
    assert get_line_by_machine(current.last_delivered("machines")) == {3: 5}
    assert current.last_run_day() == TUESDAY.date()


def test_response_files_are_read_as_payload_rows(spark, tmp_path):
    for run, text in {
        "20250407T000007": '{\n"tables": {}\n}',
        "20250408T000007": "busy",
    }.items():
        (tmp_path / f"run={run}").mkdir()
        (tmp_path / f"run={run}" / "page-1.json").write_text(text)
    payloads = read_response_files(spark, str(tmp_path)).drop("payload_id")
    assert_same_rows(payloads, [(MONDAY, '{\n"tables": {}\n}'), (TUESDAY, "busy")])
