"""Tests for audit reports over a long history of synthetic runs."""

from __future__ import annotations

from datetime import datetime

from plantlake.reports.audits import diff_latest_versions
from tests.comparing import assert_same_rows
from tests.deliveries import body, write_delivery, responses


def test_diff_finds_latest_two_versions_across_nonconsecutive_runs(spark, tmp_path):
    runs = {
        datetime(2025, 4, day): [body(sensors=[{"sensor_id": day}])]
        for day in range(1, 31)
    }
    for day, name in [(1, "oldest"), (2, "early"), (28, "Early")]:
        shifts = [
            {"shift_id": 1, "shift_name": name},
            {"shift_id": 2},
            {"shift_id": 100 + day},
        ]
        runs[datetime(2025, 4, day)].append(body(shifts=shifts))
    runs[datetime(2025, 4, 9)].append(body(defects=[{"defect_id": 1}]))
    assert_same_rows(
        diff_latest_versions(
            spark, write_delivery(tmp_path, api_payloads=responses(runs))
        ),
        [
            ("sensors", "20250429T000000", "20250430T000000", 1, 1, 0, 0),
            ("shifts", "20250402T000000", "20250428T000000", 1, 1, 1, 1),
        ],
    )
