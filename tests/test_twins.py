"""Tests that each job with a reference SQL query matches that query's columns, types and rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plantlake.catalogue import jobs
from plantlake.twin_sql import list_reference_queries
from tests.comparing import assert_matches_reference_sql

JOBS = jobs()
JOBS_WITH_REFERENCE = sorted(JOBS.keys() & list_reference_queries())

# Each of these jobs has a dedicated brute-force, round-trip or accuracy test instead.
JOBS_WITHOUT_REFERENCE = {
    "alert_incident_groups",
    "approx_reporting_sensors",
    "approx_sensor_percentiles",
    "daily_etl_run",
    "defect_root_causes",
    "forecast_line_output",
    "land_unknown_tables",
    "learn_anomaly_flag",
    "machine_behaviour_clusters",
    "maintenance_schedule_adherence",
    "plan_maintenance_work",
    "predict_alert_resolution",
    "predict_machine_failure",
    "refresh_gold_incrementally",
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, at_scale, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict]:
    """Yield a future for each selected comparison, keyed by job name and delivery.

    Jobs spend most of their time waiting on inputs this small, so several run concurrently.
    """
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (at_scale, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, delivery: str) -> int:
        session, data_dir = inputs[delivery]
        return assert_matches_reference_sql(
            JOBS[name](session, data_dir), name, data_dir
        )

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["delivery"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_reference_sql(
    comparisons: dict[tuple, Future], name: str, delivery: str
):
    row_count = comparisons[name, delivery].result()
    assert row_count > 0 or delivery != "awkward", "an empty result proves nothing"


def test_every_job_has_reference_sql_or_dedicated_test():
    assert JOBS.keys() - list_reference_queries() == JOBS_WITHOUT_REFERENCE
