"""Test the cleaning rules for the processed layer."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantlake.operators.cleaning import CLEANERS, TableCleaner
from tests.comparing import assert_same_rows
from tests.deliveries import make_df

DDL = "id bigint, name string"
EARLY = datetime(2025, 1, 1, 8)
LATE = datetime(2025, 1, 1, 9)


def test_drops_only_exact_duplicates_and_null_ids(spark):
    raw_df = make_df(
        spark, DDL, [(1, "a"), (1, "a"), (1, "A"), (2, None), (2, None), (None, "a")]
    )
    assert_same_rows(TableCleaner("id")(raw_df), [(1, "a"), (1, "A"), (2, None)])


def test_supports_string_ids(spark):
    raw_df = make_df(
        spark, "id string, value double", [("S1", None), ("S1", None), (None, 1.0)]
    )
    assert_same_rows(TableCleaner("id")(raw_df), [("S1", None)])


def test_alert_cleaner_fills_nulls_and_derives_status(spark):
    alerts = [
        dict(alert_id=1, acknowledged_at=EARLY, resolved_at=LATE, resolved_by="crew"),
        dict(alert_id=2, resolved_at=LATE, resolved_by=""),
        dict(alert_id=3, acknowledged_at=EARLY),
        dict(alert_id=4),
    ]
    clean_df = CLEANERS["alerts"](make_df(spark, "alerts", alerts))
    assert_same_rows(
        clean_df.select("alert_id", "acknowledged_at", "resolved_by", "alert_status"),
        [
            (1, EARLY, "crew", "resolved"),
            (2, LATE, "", "resolved"),
            (3, EARLY, "unknown", "acknowledged"),
            (4, None, "unknown", "pending"),
        ],
    )


@pytest.mark.parametrize(
    "table, column, placeholder",
    [
        ("defects", "corrective_action", "Corrective action not taken"),
        ("maintenance_logs", "parts_replaced", "No parts replaced"),
        ("quality_checks", "notes", "No notes provided"),
    ],
)
def test_deduplicates_before_filling_nulls(spark, table, column, placeholder):
    cleaner = CLEANERS[table]
    raw_rows = [
        {cleaner.id_column: 1, column: text} for text in (None, None, placeholder, "")
    ]
    clean_df = cleaner(make_df(spark, table, raw_rows)).select(column)
    assert_same_rows(clean_df, [(placeholder,), (placeholder,), ("",)])


def test_extended_cleaner_applies_custom_casts_and_rules(spark):
    cleaner = TableCleaner("id").extended(
        lambda df: df.filter(F.col("id") < 3), name="int"
    )
    raw_df = make_df(spark, DDL, [(1, "7"), (2, "seven"), (3, "8")])
    assert_same_rows(cleaner(raw_df), [(1, 7), (2, None)])


def test_deduplicates_skewed_rows_and_extreme_ids(at_scale):
    choice = random.Random(0).choice
    ids = [*range(-70, 600), 2**63 - 1, -(2**63), None]
    rows = [
        (i, choice(["a", None]))
        for i in ids
        for _ in range(choice([1] * 60 + [2] * 9 + [3, 4]))
    ]
    rows += [(63, "hot")] * 500 + [(None, "a"), (2**63 - 1, "a"), (-(2**63), "a")] * 2
    expected = {row for row in rows if row[0] is not None}
    assert_same_rows(TableCleaner("id")(make_df(at_scale, DDL, rows)), expected)
