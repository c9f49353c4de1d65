"""Test dimension and fact tables against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

from plantlake.functions.times import Period
from plantlake.operators.dimensions import (
    SOURCED_DIMENSIONS,
    MasterDimension,
    build_dimension,
    date_dimension,
    time_dimension,
)
from plantlake.operators.facts import FACTS
from tests.comparing import assert_same_rows, collect_rows
from tests.deliveries import make_df, make_reading

MASTERS = {
    "factories": [dict(factory_id=5)],
    "production_lines": [dict(line_id=10, factory_id=5)],
    "machines": [dict(machine_id=1, line_id=10), dict(machine_id=2, line_id=99)],
    "sensors": [dict(sensor_id=1)],
    "operators": [dict(operator_id=7)],
    "shifts": [
        dict(shift_id=1, shift_name="early"),
        dict(shift_id=1, shift_name="Early"),
    ],
    "production_orders": [dict(order_id=100, product_code="A", quantity_ordered=500)],
}


def build_fact(spark, name: str, events: list[dict], **master_overrides: list[dict]):
    fact = FACTS[name]
    tables = MASTERS | master_overrides | {fact.source: events}

    def load_table(table: str):
        return make_df(spark, table, tables[table])

    return fact.build(
        load_table(fact.source),
        lambda dim_name: build_dimension(spark, dim_name, load_table),
    )


def test_date_dimension_covers_every_day_in_period(spark):
    days = {row[0]: row[1:] for row in collect_rows(date_dimension(spark))}
    assert (len(days), min(days), max(days)) == (4018, 20200101, 20301231)
    new_year = (
        date(2021, 1, 1),
        6,
        "Friday",
        53,
        1,
        "January",
        1,
        2021,
        False,
        False,
        "FY2021-Q1",
    )
    sunday = (
        date(2024, 6, 30),
        1,
        "Sunday",
        26,
        6,
        "June",
        2,
        2024,
        True,
        False,
        "FY2024-Q2",
    )
    assert (days[20210101], days[20240630]) == (new_year, sunday)
    assert (
        date_dimension(spark, Period(date(2024, 1, 1), date(2024, 1, 10))).count() == 10
    )


def test_time_dimension_assigns_day_parts_and_peak_flags(spark):
    hours = collect_rows(time_dimension(spark))
    assert hours[3] == (3, 3, 0, "Night", "AM", "03:00 - 03:59", False)
    assert hours[12] == (12, 12, 0, "Afternoon", "PM", "12:00 - 12:59", False)
    assert [hours[hour][3] for hour in (5, 6, 11, 18)] == [
        "Night",
        "Morning",
        "Morning",
        "Evening",
    ]
    assert [row[0] for row in hours if row[-1]] == [6, 7, 8, 9, 17, 18, 19, 20]


def test_master_dimension_selects_configured_columns_present_in_source(spark):
    clean_df = make_df(
        spark, "extra string, factory_name string, factory_id bigint", [("x", "N", 5)]
    )
    dim_df = SOURCED_DIMENSIONS["dim_factory"].build(clean_df)
    assert dim_df.columns == ["factory_sk", "factory_id", "factory_name"]
    assert collect_rows(dim_df) == [(5, 5, "N")]
    unconfigured = MasterDimension("factories", "key", "factory_id")
    assert unconfigured.build(clean_df).columns == ["key", *clean_df.columns]


def test_surrogate_keys_follow_code_point_order_at_any_scale(spark, at_scale):
    codes = [None, "", "B", "a", "a ", "～", "😀"]
    orders = [dict(product_code=code) for code in codes[::-1] * 2]
    for session in (spark, at_scale):
        dim_df = SOURCED_DIMENSIONS["dim_product"].build(
            make_df(session, "production_orders", orders)
        )
        expected = [
            (i, code, code, "units", "medium") for i, code in enumerate(codes, 1)
        ]
        assert_same_rows(dim_df, expected)


def test_first_matching_keyword_determines_alert_category(spark):
    expected = [
        ("quality_threshold", "high", "Quality", True),
        ("air_quality", "critical", "Environmental", True),
        ("machine_offline", "HIGH", "Mechanical", False),
        ("offline", "low", "Electrical", False),
        ("Machine", None, "Operational", False),
        (None, "medium", "Operational", False),
    ]
    alerts_df = make_df(
        spark, "alert_type string, severity string", [row[:2] for row in expected]
    )
    dim_df = SOURCED_DIMENSIONS["dim_alert_type"].build(alerts_df)
    assert_same_rows(dim_df.drop("alert_type_sk"), expected)


def test_unmatched_readings_are_kept_with_null_foreign_keys(spark):
    readings = [
        make_reading(1, "2025-01-02T03:04:05Z"),
        make_reading(
            2, "1969-12-31 23:30:00", sensor_id=9, machine_id=2, quality_score=2**31
        ),
        make_reading(3, "n/a", sensor_id=None, machine_id=9),
    ]
    fact_df = build_fact(spark, "fact_sensor_readings", readings)
    assert_same_rows(
        fact_df.drop("timestamp", "value", "is_anomaly"),
        [
            (1, 20250102, 3, 1, 1, 10, 95),
            (2, None, 23, None, 2, None, None),
            (3, None, None, None, None, None, 95),
        ],
    )


def test_production_fact_derives_target_units_and_cycle_time(spark):
    shift = dict(order_id=100, line_id=10, shift_id=1, production_date=date(2025, 1, 2))
    output = [
        dict(shift, units_produced=units, downtime_minutes=30) for units in (900, 0, -1)
    ]
    fact_df = build_fact(spark, "fact_production", output)
    keys = (20250102, 5, 10, 1, 1, 100)
    assert_same_rows(
        fact_df.select(
            *FACTS["fact_production"].foreign_keys, "target_units", "cycle_time_avg"
        ),
        [(*keys, 500, 0.5), (*keys, 500, None), (*keys, 500, None)],
    )
    assert fact_df.select("production_sk").distinct().count() == 3


def test_duplicate_order_id_fans_out_to_four_production_facts(spark):
    orders = [
        dict(order_id=100, product_code="A", quantity_ordered=units) for units in (1, 2)
    ]
    fact_df = build_fact(
        spark, "fact_production", [dict(order_id=100)], production_orders=orders
    )
    assert_same_rows(fact_df.select("target_units"), [(1,), (1,), (2,), (2,)])


def test_quality_fact_derives_defect_rate_and_pass_flag(spark):
    cases = {
        ("PASS", 5, 200): (2.5, True),
        ("pass ", None, 200): (None, False),
        ("fail", 5, 0): (0.0, False),
        (None, 5, None): (0.0, False),
    }
    checks = [
        dict(zip(("result", "defects_found", "sample_size"), case)) for case in cases
    ]
    fact_df = build_fact(spark, "fact_quality", checks)
    assert_same_rows(fact_df.select("defect_rate_pct", "check_passed"), cases.values())


def test_operator_lookup_uses_first_number_in_performed_by(spark):
    cases = {
        "Tech 7": 7,
        "-007 and 8": 7,
        "8 and 7": None,
        "crew": None,
        "9" * 30: None,
    }
    logs = [dict(performed_by=text, cost=float(i)) for i, text in enumerate(cases)]
    fact_df = build_fact(spark, "fact_maintenance", logs)
    assert_same_rows(
        fact_df.select("cost_amount", "operator_sk", "downtime_hours", "labor_hours"),
        [
            (float(i), operator_sk, None, 0.0)
            for i, operator_sk in enumerate(cases.values())
        ],
    )


def test_resolution_time_truncates_timestamps_to_seconds(spark):
    triggered_at = datetime(2025, 1, 2, 10, 0, 0, 900_000)
    resolved_times = [
        datetime(2025, 1, 2, 10, 1, 30, 100),
        datetime(2025, 1, 2, 9, 59),
        None,
    ]
    alerts = [dict(triggered_at=triggered_at, resolved_at=ts) for ts in resolved_times]
    fact_df = build_fact(spark, "fact_alerts", alerts)
    assert_same_rows(
        fact_df.select("time_sk", "resolution_time_min", "acknowledged_flag"),
        [(10, 1.5, True), (10, -1.0, True), (10, None, False)],
    )
