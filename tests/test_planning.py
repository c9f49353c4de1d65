"""Tests for root cause analysis and maintenance planning on small datasets with known answers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import count, product

import pytest

from plantlake.functions.times import Period
from plantlake.models.maintenance_plan import plan_maintenance_work
from plantlake.models.root_causes import defect_root_causes
from tests.comparing import query_duckdb, assert_same_rows, collect_rows
from tests.deliveries import body, write_delivery, make_reading, responses

MONDAY = date(2025, 4, 7)
SEVERITIES = ["critical", "Critical"]


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def test_injected_causes_of_defect_spike_rank_first(spark, tmp_path):
    """Inject three days of anomalies (sensor 2, machine 2) and defects (shift 2, product B)."""
    ids, output_rows, readings = count(), [], []
    for offset, entity_id in product(range(30), (1, 2, 3)):
        is_spike = entity_id == 2 and 20 <= offset <= 22
        shift = dict(
            line_id=1,
            shift_id=entity_id,
            order_id=entity_id,
            production_date=day(offset),
        )
        units = dict(units_produced=1000, units_defective=120 if is_spike else 10)
        output_rows.append(dict(shift, output_id=next(ids), **units))
        for hour in range(12):
            ts = datetime.combine(day(offset), time(hour))
            source = dict(sensor_id=entity_id, machine_id=entity_id)
            readings.append(
                make_reading(next(ids), ts, is_anomaly=is_spike or hour == 0, **source)
            )
    data_dir = write_delivery(
        tmp_path,
        production_output=output_rows,
        sensor_readings=readings,
        machines=[dict(machine_id=entity_id, line_id=1) for entity_id in (1, 2, 3)],
        production_orders=[
            dict(order_id=i, product_code=code) for i, code in enumerate("ABC", 1)
        ],
    )
    ranked_rows = defect_root_causes(spark, data_dir).orderBy("cause_rank").collect()
    assert {(row.rise_start, row.rise_end) for row in ranked_rows} == {
        (day(20), day(22))
    }
    assert [row.cause_rank for row in ranked_rows] == [1, 2, 3, 4]
    causes = {row.cause_type: row.cause for row in ranked_rows}
    assert causes == {"machine": "2", "sensor": "2", "product": "B", "shift": "2"}


def run_defect_spike_scenario(data_dir, overrides: dict, **tables: list[dict]) -> str:
    """Write a delivery whose defect rate spikes from 1% to 12% for three days.

    Baseline rows use order 1 and shift 1; `overrides` applies only to the spike days.
    """
    baseline = dict(
        line_id=1, shift_id=1, order_id=1, units_produced=1000, units_defective=10
    )
    daily_rows = (
        [baseline] * 20
        + [baseline | overrides | dict(units_defective=120)] * 3
        + [baseline] * 5
    )
    output_rows = [
        dict(row, output_id=i, production_date=day(i))
        for i, row in enumerate(daily_rows)
    ]
    orders = [dict(order_id=1, product_code="A"), dict(order_id=2, product_code="B")]
    return write_delivery(
        data_dir, production_output=output_rows, production_orders=orders, **tables
    )


@pytest.mark.parametrize(
    "changed, cause",
    [(dict(order_id=2), ("product", "B")), (dict(shift_id=2), ("shift", "2"))],
)
def test_spike_is_attributed_only_to_changed_factor(spark, tmp_path, changed, cause):
    causes_df = defect_root_causes(spark, run_defect_spike_scenario(tmp_path, changed))
    assert collect_rows(causes_df.select("cause_type", "cause", "cause_rank")) == [
        (*cause, 1)
    ]


def test_all_candidate_causes_are_ranked(spark, tmp_path):
    ts = datetime.combine(day(21), time())
    readings = [
        make_reading(i, ts, sensor_id=i % 8, is_anomaly=True) for i in range(80)
    ]
    machines = [dict(machine_id=1, line_id=1)]
    data_dir = run_defect_spike_scenario(
        tmp_path, {}, sensor_readings=readings, machines=machines
    )
    assert (
        defect_root_causes(spark, data_dir).where("cause_type = 'sensor'").count() == 8
    )


def test_causes_are_ranked_by_score_within_each_spike(spark, learning_dir, awkward_dir):
    for data_dir in (learning_dir, awkward_dir):
        causes_pdf = defect_root_causes(spark, data_dir).toPandas()
        assert (
            len(causes_pdf) > 0
            and (causes_pdf.defect_rate > causes_pdf.baseline_rate).all()
        )
        candidates_pdf = causes_pdf.dropna(subset="cause").sort_values("cause_rank")
        for _, spike_pdf in candidates_pdf.groupby(["line_id", "rise_start"]):
            assert list(spike_pdf.cause_rank) == list(range(1, len(spike_pdf) + 1))
            assert (
                spike_pdf.score.is_monotonic_decreasing
                and spike_pdf.score.between(0, 1).all()
            )


def compute_daily_losses(data_dir: str) -> dict[tuple, dict[date, float]]:
    """Map each (machine_id, reason, factory_id) to its lost units per eligible maintenance date."""
    losses = defaultdict(dict)
    for *visit, planned_date, lost_units in query_duckdb(
        data_dir, "FROM maintenance_options"
    ):
        losses[tuple(visit)][planned_date] = lost_units
    return losses


def has_improving_cycle(
    plan: dict[tuple, date | None], losses: dict, capacity: Counter
) -> bool:
    """Check one factory's plan for a negative-cost cycle using Floyd-Warshall.

    Such a cycle of reassignments would schedule more visits or lose fewer units.
    """

    def get_cost(visit: tuple, planned_date: date | None) -> float:
        return (
            losses[visit][planned_date]
            if planned_date
            else {"due": 1e8, "at_risk": 1e9}[visit[1]]
        )

    nodes = ["spare", None, *Period.starting(date(2025, 4, 1), 14).days]
    used_slots = Counter(plan.values())
    dist = defaultdict(lambda: math.inf)
    for node in nodes[1:]:
        dist["spare", node] = 0
        dist[node, "spare"] = (
            0 if node is None or used_slots[node] < capacity[node] else math.inf
        )
    for visit, assigned in plan.items():
        for dst in (None, *losses[visit]):
            dist[assigned, dst] = min(
                dist[assigned, dst], get_cost(visit, dst) - get_cost(visit, assigned)
            )
    for via, src, dst in product(nodes, repeat=3):
        dist[src, dst] = min(dist[src, dst], dist[src, via] + dist[via, dst] + 1e-4)
    return any(dist[node, node] < 0 for node in nodes)


def assert_optimal_plan(plan_df, data_dir: str) -> list[tuple]:
    rows = collect_rows(plan_df)
    losses = compute_daily_losses(data_dir)
    assert_same_rows([row[:3] for row in rows], losses)
    slots = {row[:3]: row[3] for row in query_duckdb(data_dir, "FROM technician_slots")}
    assert Counter(row[2:5] for row in rows if row[3]) <= Counter(slots)
    for *visit, work_date, operator_id, lost_units in rows:
        assert lost_units == (
            pytest.approx(losses[tuple(visit)][work_date]) if work_date else None
        )
        assert (operator_id is None) == (work_date is None)
    for factory_id in {row[2] for row in rows}:
        capacity = Counter()
        for (slot_factory_id, work_date, _), slot_count in slots.items():
            capacity[work_date] += slot_count * (slot_factory_id == factory_id)
        factory_plan = {row[:3]: row[3] for row in rows if row[2] == factory_id}
        assert not has_improving_cycle(factory_plan, losses, capacity)
    return rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a delivery where one factory has most of the 90 machines and too few technician slots.

    Some line and operator IDs have no matching record.
    """
    rng, ids = random.Random(4), count()

    def generate_rows(size: int, id_column: str, **choices: list) -> list[dict]:
        records = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(size)
        ]
        records = [
            row | {id_column: next(ids) if rng.random() < 0.95 else None}
            for row in records
        ]
        return records + records[:5]

    machine_ids = list(range(90))
    line_ids = list(range(9))
    dates = [day(n) for n in range(-8, 10)]
    past_dates = [day(n) for n in range(-36, -4)]
    schedules = generate_rows(
        150, "schedule_id", machine_id=machine_ids, scheduled_date=dates
    )
    alert_times = [
        datetime.combine(d, time(hour)) for d in past_dates[-10:] for hour in (0, 23)
    ]
    roster_choices = dict(
        operator_id=[1, 2, 3, None], factory_id=[0, 0, 0, 1], job_slots=[-1, 0, 1, 2, 3]
    )
    return write_delivery(
        tmp_path_factory.mktemp("crowded"),
        api_payloads=responses(
            {datetime(2025, 4, 2): [body(maintenance_schedules=schedules)]}
        ),
        machines=[
            dict(machine_id=i, line_id=rng.choice(line_ids))
            for i in machine_ids + machine_ids[:9]
        ],
        production_lines=[dict(line_id=i, factory_id=i // 7) for i in line_ids[:-1]],
        operators=[dict(operator_id=1), dict(operator_id=2)],
        alerts=generate_rows(
            70,
            "alert_id",
            machine_id=machine_ids,
            severity=SEVERITIES,
            triggered_at=alert_times,
        ),
        maintenance_logs=generate_rows(
            99, "log_id", machine_id=machine_ids, downtime_hours=[-1.0, 0.5, 7.0]
        ),
        production_output=generate_rows(
            300,
            "output_id",
            line_id=line_ids,
            production_date=past_dates,
            units_produced=[-9, 70, 900],
        ),
        technician_roster=generate_rows(
            120, "roster_id", work_date=dates, **roster_choices
        ),
    )


@pytest.mark.parametrize("shard_machines", [2000, 12])
def test_plan_is_optimal_under_limited_capacity(spark, crowded_dir, shard_machines):
    plan_df = plan_maintenance_work(spark, crowded_dir, shard_machines=shard_machines)
    scheduled = [row for row in assert_optimal_plan(plan_df, crowded_dir) if row[3]]
    assert 20 < len(scheduled) < plan_df.where("factory_id IS NOT NULL").count()


def test_plan_loses_fewer_units_than_mid_window_baseline(spark, learning_dir):
    plan_rows = assert_optimal_plan(
        plan_maintenance_work(spark, learning_dir), learning_dir
    )
    losses = compute_daily_losses(learning_dir)
    scheduled = [
        (row[5], sorted(losses[row[:3]].items())) for row in plan_rows if row[3]
    ]
    assert sum(loss for loss, _ in scheduled) < sum(
        options[len(options) // 2][1] for _, options in scheduled
    )


def test_plan_has_at_most_one_visit_per_machine_for_edge_cases(spark, awkward_dir):
    period = Period.starting(date(2025, 1, 2), 21)
    plan_pdf = plan_maintenance_work(spark, awkward_dir, period).toPandas()
    assert (
        len(plan_pdf) > 0
        and plan_pdf.machine_id.is_unique
        and plan_pdf.machine_id.notna().all()
    )
