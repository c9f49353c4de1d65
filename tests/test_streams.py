"""Tests that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plantlake.catalogue import jobs
from plantlake.sources.partitioned import PartitionedTable
from plantlake.streaming.anomalies import stream_anomaly_bursts, stream_confirmed_alerts
from plantlake.streaming.runner import Pace
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.deliveries import (
    add_file,
    body,
    write_delivery,
    get_file_mtimes,
    make_reading,
    responses,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}
STREAMING_TABLES = ("sensor_readings", "alerts", "api_payloads")
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
MINUTE = timedelta(minutes=1)

# The start of a Monday, so rows on either side land in different partitions.
MIDNIGHT = datetime(2025, 1, 6)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_does_not_double_count_after_post_commit_crash(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    """Rows arrive in three files, out of event-time order and with duplicates across files.

    In the second batch, the stream crashes after the commit to each table and is restarted.
    """
    initial_rows = {table: awkward_tables[table][::3] for table in STREAMING_TABLES}
    data_dir = write_delivery(tmp_path / "in", **(awkward_tables | initial_rows))

    def run_stream():
        return STREAMING_JOBS[name](
            spark, data_dir, str(tmp_path / "state"), ONE_FILE_PER_BATCH
        )

    run_stream()
    for table in STREAMING_TABLES:
        for offset in (1, 2):
            add_file(data_dir, table, awkward_tables[table][offset::3])

    original_commit = PartitionedTable.commit
    commit_counts = Counter()

    def commit_then_fail_once(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        commit_counts[table.root.path] += 1
        if commit_counts[table.root.path] == 1:
            raise OSError("power cut")

    monkeypatch.setattr(PartitionedTable, "commit", commit_then_fail_once)
    for _ in (tmp_path / "state").glob("*/_revisions"):
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream()
    assert_matches_reference_sql(run_stream(), name, data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_small_batch_writes_few_rows_regardless_of_state_size(spark, tmp_path, name):
    def make_anomaly(reading_id: int, source_id: int, ts: datetime) -> dict:
        return make_reading(
            reading_id, ts, sensor_id=source_id, machine_id=source_id, is_anomaly=True
        )

    ids, noon = range(300), MIDNIGHT + 720 * MINUTE
    data_dir = write_delivery(
        tmp_path / "in",
        sensor_readings=[make_anomaly(i, i, noon - 2 * MINUTE) for i in ids],
        sensors=[dict(sensor_id=i, max_threshold=0.0) for i in ids],
        alerts=[dict(alert_id=i, machine_id=i, triggered_at=noon) for i in ids],
        production_orders=[dict(order_id=i) for i in ids],
    )
    STREAMING_JOBS[name](spark, data_dir, str(tmp_path / "state"))
    existing_files = get_file_mtimes(tmp_path / "state").keys()
    add_file(data_dir, "sensor_readings", [make_anomaly(999, 7, noon - MINUTE)])
    order_payload = body(production_orders=[dict(order_id=7, status="closed")])
    add_file(data_dir, "api_payloads", responses({noon: [order_payload]}))
    assert_matches_reference_sql(
        STREAMING_JOBS[name](spark, data_dir, str(tmp_path / "state")), name, data_dir
    )
    new_files = get_file_mtimes(tmp_path / "state").keys() - existing_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 3


def test_late_anomaly_merges_two_bursts_across_midnight(spark, tmp_path):
    def make_anomaly(reading_id: int, ts: datetime) -> dict:
        return make_reading(reading_id, ts, sensor_id=reading_id % 2, is_anomaly=True)

    start = MIDNIGHT - 10 * MINUTE
    end = MIDNIGHT + 10 * MINUTE
    data_dir = write_delivery(
        tmp_path / "in", sensor_readings=[make_anomaly(1, start), make_anomaly(3, end)]
    )
    state_dir = str(tmp_path / "state")
    bursts_df = stream_anomaly_bursts(spark, data_dir, state_dir)
    assert_same_rows(bursts_df, [(1, start, start, 1, 1), (1, end, end, 1, 1)])
    add_file(
        data_dir, "sensor_readings", [make_anomaly(2, MIDNIGHT), make_anomaly(1, start)]
    )
    assert_same_rows(
        stream_anomaly_bursts(spark, data_dir, state_dir), [(1, start, end, 3, 2)]
    )


def test_very_late_anomaly_extends_long_burst_without_rewriting_files(spark, tmp_path):
    def make_anomalies(*days: int) -> list[dict]:
        return [
            make_reading(day, MIDNIGHT + timedelta(days=day), is_anomaly=True)
            for day in days
        ]

    def run_stream():
        return stream_anomaly_bursts(
            spark, data_dir, str(tmp_path / "state"), gap=timedelta(6)
        )

    data_dir = write_delivery(
        tmp_path / "in", sensor_readings=make_anomalies(0, 6, 12, 18, 24, 30, 70)
    )
    existing_files = set(run_stream().inputFiles())
    add_file(data_dir, "sensor_readings", make_anomalies(-6))
    bursts_df = run_stream()
    assert_same_rows(bursts_df.select("anomalies"), [(7,), (1,)])
    assert existing_files < set(bursts_df.inputFiles())


def test_late_anomaly_from_previous_day_confirms_alert(spark, tmp_path):
    alerts = [dict(alert_id=7, machine_id=1, triggered_at=MIDNIGHT)]
    data_dir = write_delivery(tmp_path / "in", alerts=alerts)
    state_dir = str(tmp_path / "state")
    assert stream_confirmed_alerts(spark, data_dir, state_dir).count() == 0
    window_start = MIDNIGHT - 5 * MINUTE
    timestamps = [window_start, window_start - timedelta(microseconds=1)]
    add_file(
        data_dir,
        "sensor_readings",
        [make_reading(1, ts, is_anomaly=True) for ts in timestamps],
    )
    confirmed_df = stream_confirmed_alerts(spark, data_dir, state_dir)
    assert_same_rows(confirmed_df, [(7, 1, MIDNIGHT, 1, window_start, window_start)])
