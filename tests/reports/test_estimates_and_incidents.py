"""Tests for reports with no reference SQL, checked against exact counts and brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement

from plantlake.reports.alerts import alert_incident_groups
from plantlake.reports.maintenance import maintenance_schedule_adherence
from plantlake.reports.signals import (
    approx_reporting_sensors,
    approx_sensor_percentiles,
)
from tests.comparing import (
    query_duckdb,
    assert_same_rows,
    reference_connected_components,
    collect_rows,
)
from tests.deliveries import body, write_delivery, make_reading, responses


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, learning_dir, awkward_dir
):
    exact_sql = """SELECT sensor_id, list(value ORDER BY value) FROM distinct_readings
        WHERE sensor_id IS NOT NULL AND value IS NOT NULL GROUP BY sensor_id"""
    for data_dir in (learning_dir, awkward_dir):
        values_by_sensor = dict(query_duckdb(data_dir, exact_sql))
        actual = collect_rows(approx_sensor_percentiles(spark, data_dir))
        assert sorted(row[:2] for row in actual) == sorted(
            (s, len(v)) for s, v in values_by_sensor.items()
        )
        for sensor_id, count, *estimates in actual:
            for quantile, estimate in zip((0.01, 0.5, 0.99), estimates):
                min_rank = bisect_left(values_by_sensor[sensor_id], estimate) + 1
                max_rank = bisect_right(values_by_sensor[sensor_id], estimate)
                tolerance = 0.002 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )


def test_approx_sensor_counts_are_within_five_percent(spark, awkward_dir, tmp_path):
    rng = random.Random(1)
    readings = [
        make_reading(
            i, datetime(2025, 1, rng.randint(1, 12)), sensor_id=rng.randrange(50_000)
        )
        | dict(is_anomaly=rng.random() < 0.2)
        for i in range(60_000)
    ]
    exact_sql = """WITH seen AS (
            SELECT DISTINCT reading_time::DATE AS day, sensor_id, is_anomaly
            FROM timed_readings WHERE sensor_id IS NOT NULL
        )
        SELECT d.day, count(DISTINCT sensor_id) FILTER (s.day = d.day), count(DISTINCT sensor_id),
            count(DISTINCT sensor_id) FILTER (is_anomaly)
        FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 6 AND d.day
        GROUP BY d.day ORDER BY d.day"""
    for data_dir in (awkward_dir, write_delivery(tmp_path, sensor_readings=readings)):
        actual = sorted(collect_rows(approx_reporting_sensors(spark, data_dir)))
        for (day, *estimates), (expected_day, *counts) in zip(
            actual, query_duckdb(data_dir, exact_sql), strict=True
        ):
            assert day == expected_day
            assert all(
                abs(estimate - n) <= max(2, 0.05 * n)
                for estimate, n in zip(estimates, counts)
            )


def test_incident_groups_match_brute_force_pairwise_comparison(at_scale, awkward_dir):
    alerts = query_duckdb(
        awkward_dir,
        """SELECT DISTINCT alert_id, machine_id, triggered_at, alert_type,
            (SELECT min(line_id) FROM machines m WHERE m.machine_id = a.machine_id)
        FROM alerts a
        WHERE alert_id IS NOT NULL AND machine_id IS NOT NULL AND triggered_at IS NOT NULL""",
    )

    def are_linked(left: tuple, right: tuple) -> bool:
        same_type_and_line = left[3:] == right[3:] and None not in left[3:]
        within_window = abs(left[2] - right[2]) <= timedelta(minutes=10)
        return within_window and (left[1] == right[1] or same_type_and_line)

    pairs = combinations_with_replacement(alerts, 2)
    incident_by_alert = reference_connected_components(
        (a[0], b[0]) for a, b in pairs if are_linked(a, b)
    )
    alerts_by_incident = defaultdict(list)
    for alert in alerts:
        alerts_by_incident[incident_by_alert[alert[0]]].append(alert)

    def summarize_incident(incident_id: int) -> tuple:
        alert_ids, machine_ids, trigger_times, *_ = zip(
            *alerts_by_incident[incident_id]
        )
        return (
            incident_id,
            len(set(alert_ids)),
            len(set(machine_ids)),
            min(trigger_times),
        )

    expected = [
        (alert_id, *summarize_incident(incident_id))
        for alert_id, incident_id in incident_by_alert.items()
    ]
    assert max(row[3] for row in expected) > 2
    assert_same_rows(alert_incident_groups(at_scale, awkward_dir), expected)


def test_schedule_matches_first_log_of_same_type_from_tolerance_window_start(
    spark, tmp_path
):
    def make_record(
        machine_id: int, maintenance_type: str = "inspection", **fields: object
    ) -> dict:
        return dict(machine_id=machine_id, maintenance_type=maintenance_type, **fields)

    scheduled_days = {1: 10, 2: 10, 3: 10, 4: 10, 5: 27, 6: 26}
    schedules = [
        make_record(i, schedule_id=i, scheduled_date=date(2025, 3, d))
        for i, d in scheduled_days.items()
    ]
    schedules += [
        make_record(1, schedule_id=7),
        make_record(None, schedule_id=8),
        *schedules,
    ]
    performed_days = [(1, 7), (1, 9), (2, 6), (2, 14), (5, 31), (6, None)]
    logs = [
        make_record(machine_id, log_id=i, performed_date=day and date(2025, 3, day))
        for i, (machine_id, day) in enumerate(performed_days)
    ]
    logs.append(
        make_record(3, "corrective", log_id=20, performed_date=date(2025, 3, 10))
    )
    late_log = make_record(
        4, " Inspection", log_id=21, performed_date=date(2025, 3, 13)
    )
    response_body = body(maintenance_schedules=schedules, maintenance_logs=[late_log])
    payloads = responses({datetime(2025, 3, 30): [response_body]})
    actual_df = maintenance_schedule_adherence(
        spark, write_delivery(tmp_path, maintenance_logs=logs, api_payloads=payloads)
    )
    assert_same_rows(
        actual_df.select("schedule_id", "days_late", "status"),
        [
            (1, -3, "on_time"),
            (2, 4, "late"),
            (3, None, "overdue"),
            (4, 3, "on_time"),
            (5, None, "open"),
            (6, None, "overdue"),
        ],
    )
