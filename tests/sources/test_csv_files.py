"""Tests that exports are standard CSV and round-trip through Spark and other readers."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from plantlake.sources.csv_files import CsvFormat, ExportFolder
from tests.comparing import assert_same_rows
from tests.deliveries import EDGE_CASE_STRINGS, make_df

TEXTS = [
    *EDGE_CASE_STRINGS,
    '"',
    '""',
    '\\"',
    "lone\rreturn",
    "\n",
    "\t",
    "#1",
    "null",
    "x" * 20_000,
]
TEXTS += ["a\0b", 'a\0"b', "\u2028", "\x85"]


def read_part_files(path: str) -> str:
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(path).glob("part-*"))
    )


@pytest.mark.parametrize(
    "dialect", [CsvFormat(), CsvFormat(";", header=False), CsvFormat("\t")]
)
def test_edge_case_strings_round_trip(spark, tmp_path, dialect):
    df = make_df(
        spark, "text string, id bigint", [(text, i) for i, text in enumerate(TEXTS)]
    )
    exports = ExportFolder(spark, str(tmp_path), dialect)
    path = exports.write("t", df.coalesce(1))
    expected = [(text or None, i) for i, text in enumerate(TEXTS)]
    assert_same_rows(exports.read("t", df.schema), expected)

    (file,) = Path(path).glob("part-*")
    with file.open(newline="", encoding="utf-8") as csv_file:
        actual = [row[0] for row in csv.reader(csv_file, delimiter=dialect.separator)]
    assert actual == ["text"] * dialect.header + TEXTS


def test_nulls_empty_strings_and_timestamps_use_standard_format(spark, tmp_path):
    ddl = "a string, b string, day date, at timestamp, flag boolean"
    row = (None, "", date(2025, 1, 2), datetime(2025, 1, 2, 3, 4, 5, 6), True)
    path = ExportFolder(spark, str(tmp_path)).write(
        "t", make_df(spark, ddl, [row]).coalesce(1)
    )
    assert (
        read_part_files(path)
        == 'a,b,day,at,flag\n,"",2025-01-02,2025-01-02 03:04:05.000006,true\n'
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    exports.write("t", spark.range(5))
    exports.write("t", spark.range(2))
    assert exports.tables() == ["t"]
    assert_same_rows(exports.read("t"), [("0",), ("1",)])


@pytest.mark.parametrize("exported_before", [False, True])
def test_failed_export_is_not_visible_to_readers(spark, tmp_path, exported_before):
    exports = ExportFolder(spark, str(tmp_path))
    if exported_before:
        exports.write("t", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        exports.write(
            "t", spark.range(8).filter("assert_true(id < 7, 'disk full') IS NULL")
        )
    assert [exports.read(table).count() for table in exports.tables()] == [
        3
    ] * exported_before
