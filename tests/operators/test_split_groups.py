"""Test operators that split skewed groups across tasks against sequential Python references."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plantlake.operators.clipping import sigma_clip
from plantlake.operators.components import connected_components
from plantlake.operators.running import running_sum
from plantlake.operators.sessions import sessionize
from plantlake.operators.timelines import Timelines
from plantlake.operators.trailing import count_trailing_events, with_trailing_moments
from tests.comparing import assert_same_rows, reference_connected_components
from tests.deliveries import make_df

EVENTS_SCHEMA = "key bigint, at timestamp, id bigint, value double"
PROBES_SCHEMA = "key bigint, asked timestamp, probe bigint"
HOUR = timedelta(hours=1)
DAY = 24 * HOUR


def random_events(count: int, seed: int, days: int) -> list[tuple]:
    """Generate events skewed to key 1. Whole hours around the epoch make ties and boundary cases common."""
    rng = random.Random(seed)

    def make_event(event_id: int) -> tuple:
        ts = datetime(1970, 1, 1) + HOUR * rng.randint(-12 * days, 12 * days)
        ts += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        value = rng.choice([-9999.0] + [rng.gauss(50, 2)] * 40)
        return rng.choice([1, 1, 1, 1, 2, 3]), ts, event_id, value

    return [make_event(event_id) for event_id in range(count)]


def test_running_sum_accumulates_across_range_partitions(at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, 1, 1, 1, 2]), i, rng.randint(-5, 9))
        for i in range(300)
    ]
    totals, expected = Counter(), []
    for key, position, value in rows:
        totals[key] += value
        expected.append((key, position, value, totals[key]))
    df = make_df(at_scale, "key bigint, position bigint, value bigint", rows[::-1])
    assert_same_rows(
        running_sum(df, ["key"], ["position"], "total", F.col("value")), expected
    )


@pytest.mark.parametrize("busy_above", [0, 200, 10_000])
def test_running_sum_accumulates_across_time_slices(at_scale, busy_above):
    events = random_events(600, seed=2, days=200)
    expected = [
        (*event, sum(other[0] == event[0] and other <= event for other in events))
        for event in events
        if event[3] > 52
    ]
    df = make_df(at_scale, EVENTS_SCHEMA, events)
    timelines = Timelines(df, "key", busy_above)
    result_df = timelines.running_sum(
        df, ["at", "id"], "n", F.lit(1), F.col("value") > 52
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("days", [3, 2000])
@pytest.mark.parametrize("busy_above", [0, 10_000])
def test_as_of_join_matches_latest_event_with_unbounded_lookback(
    at_scale, busy_above, days
):
    events = random_events(300, seed=3, days=days)
    probes = [event[:3] for event in random_events(100, seed=4, days=days + 1)]
    probes.append((9, datetime(1970, 1, 1), 100))

    def get_latest_event(key: int, probe_ts: datetime) -> tuple:
        candidates = (
            event[1:] for event in events if event[0] == key and event[1] <= probe_ts
        )
        return max(candidates, default=(None, None, None))

    df = make_df(at_scale, EVENTS_SCHEMA, events)
    timelines = Timelines(df, "key", busy_above)
    joined_df = timelines.as_of_join(
        make_df(at_scale, PROBES_SCHEMA, probes), df, "asked", "at"
    )
    assert_same_rows(
        joined_df, [(*probe, *get_latest_event(*probe[:2])) for probe in probes]
    )


def test_splits_hot_key_with_identical_timestamps_and_preserves_order(at_scale):
    fixed_ts = datetime(2025, 1, 1)
    events = [(1, fixed_ts, event_id, 0.5) for event_id in range(800)]
    df = make_df(at_scale, EVENTS_SCHEMA, events)
    timelines = Timelines(df, "key", busy_above=100)
    for order_by in (["at", "id"], ["at"]):
        slice_sizes = timelines.sliced(df, order_by).groupBy("_slice").count().collect()
        assert max(row["count"] for row in slice_sizes) < len(events) / 2

    counts_df = timelines.running_sum(df, ["at", "id"], "n", F.lit(1), F.lit(True))
    assert_same_rows(counts_df, [(*event, event[2] + 1) for event in events])
    probes = [(1, fixed_ts - HOUR, 0), (1, fixed_ts, 1), (1, fixed_ts + HOUR, 2)]
    joined_df = timelines.as_of_join(
        make_df(at_scale, PROBES_SCHEMA, probes), df, "asked", "at"
    )
    assert_same_rows(joined_df.select("probe", "id"), [(0, None), (1, 799), (2, 799)])


def test_trailing_event_window_includes_both_bounds(spark):
    events = random_events(300, seed=5, days=6)
    probes = [event[:3] for event in random_events(100, seed=6, days=7)]

    def summarize_window(key: int, probe_ts: datetime) -> tuple:
        times = [
            ts
            for event_key, ts, *_ in events
            if event_key == key and probe_ts - 3 * HOUR <= ts <= probe_ts
        ]
        return len(times), min(times, default=None), max(times, default=None)

    result_df = count_trailing_events(
        make_df(spark, PROBES_SCHEMA, probes),
        make_df(spark, EVENTS_SCHEMA, events),
        "key",
        "asked",
        "at",
        3 * HOUR,
    )
    assert_same_rows(
        result_df, [(*probe, *summarize_window(*probe[:2])) for probe in probes]
    )


@pytest.mark.parametrize("busy_above", [0, 200, 10_000])
def test_trailing_moments_are_unaffected_by_outliers_outside_window(spark, busy_above):
    events = random_events(500, seed=7, days=10)

    def compute_moments(key: int, end_ts: datetime) -> tuple:
        values = [
            value
            for event_key, ts, _, value in events
            if event_key == key and end_ts - DAY <= ts < end_ts
        ]
        mean = statistics.mean(values) if values else None
        return len(values), mean, statistics.stdev(values) if len(values) > 1 else None

    df = make_df(spark, EVENTS_SCHEMA, events)
    result_df = with_trailing_moments(
        df, Timelines(df, "key", busy_above), "at", "value", DAY
    )
    assert_same_rows(
        result_df, [(*event, *compute_moments(*event[:2])) for event in events]
    )


def test_session_ends_when_inactivity_exceeds_gap(spark):
    rng = random.Random(8)
    rows = [
        (key, ts, ts + HOUR * rng.choice([0, 0, 0, 1, 9]))
        for key, ts, *_ in random_events(200, seed=8, days=25)
    ]
    sessions: list[list[tuple]] = []
    for row in sorted(rows):
        last_session = sessions[-1] if sessions else []
        if any(
            key == row[0] and row[1] - end <= 2 * HOUR for key, _, end in last_session
        ):
            last_session.append(row)
        else:
            sessions.append([row])
    expected = [
        (*row, session[0][1], max(end for *_, end in session))
        for session in sessions
        for row in session
    ]
    df = make_df(spark, "key bigint, start timestamp, end timestamp", rows)
    assert_same_rows(sessionize(df, ["key"], "start", "end", 2 * HOUR), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(850, 950)),
        (7000, 7000),
    ]
    edges += [(rng.randint(300, 500), rng.randint(300, 500)) for _ in range(90)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("values_per_task", [0, 50, 10_000])
def test_sigma_clip_matches_reference_within_and_across_tasks(spark, values_per_task):
    rng = random.Random(10)
    groups = {
        1: [round(rng.gauss(0, 1), 2) for _ in range(150)] + [20.0, 400.0, -9999.0],
        2: [5.0] * 30 + [6.0],
        3: [0.1] * 3,
        4: [1.0],
    }

    def reference_sigma_clip(values: list[float]) -> tuple:
        remaining, iterations = values, 0
        while True:
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            inliers = [
                value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if inliers == remaining:
                return len(values), len(remaining), iterations, mean, stddev
            remaining, iterations = inliers, iterations + 1

    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key bigint, value double", rows)
    result_df = sigma_clip(df, "key", "value", values_per_task=values_per_task)
    assert_same_rows(
        result_df,
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )
