"""Maintenance scheduling: assign a day and a technician to each due or at-risk machine.

A visit stops the machine's line, so its cost is the line's average output for that duration and
weekday. Subject to each factory's roster, the plan first maximizes the number of at-risk machines
scheduled, then the number of due machines, and finally minimizes lost output.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present
from plantlake.functions.times import Period
from plantlake.operators.assignment import SHARD_ITEMS, assign
from plantlake.operators.joins import lookup
from plantlake.operators.masters import get_machine_lines, aggregate_by_key
from plantlake.operators.running import with_row_number, running_sum
from plantlake.plant import Plant, open_plant
from plantlake.schemas import LEEWAY_DAYS, TECHNICIAN_ROSTER
from plantlake.session import materialize
from plantlake.sources.delivery import Delivery

# A machine is at risk if it had a RISK_SEVERITY alert in the RISK_DAYS before the plan starts. It
# must then be serviced within the first RISK_DAYS of the plan.
RISK_SEVERITY = "critical"
RISK_DAYS = 7

# Weeks of history before the plan used to estimate a line's output.
BASELINE_WEEKS = 4

# Default visit duration for a machine with no recorded downtime.
DEFAULT_STOP_HOURS = 2.0

# Scaled cost of a factory's largest loss times the days in the plan. Integers avoid rounding error.
_MAX_COST = 1 << 44
_UNLIMITED = 1 << 40


def _days_before(period: Period, num_days: int) -> Period:
    return Period.starting(period.first_day - timedelta(days=num_days), num_days)


def _hourly_output(plant: Plant, period: Period) -> DataFrame:
    """Return each line_id's average units per hour as ``pace``, an array indexed by weekday."""
    in_baseline = _days_before(period, 7 * BASELINE_WEEKS).covers("production_date")
    weekday = F.weekday("production_date")
    units = F.col("units_produced").cast("double")
    hourly_rates = (
        F.sum(F.when(weekday == day, units)) / (24 * BASELINE_WEEKS) for day in range(7)
    )
    output = plant.clean("production_output").filter(in_baseline & (units > 0))
    return aggregate_by_key(output, "line_id", pace=F.array(*hourly_rates))


def find_maintenance_candidates(plant: Plant, period: Period) -> DataFrame:
    """Return due and at-risk machines with their ``reason``, factory and ``losses``: an array of
    lost output per day of the period, null on days outside the machine's service window.
    """
    is_risk_alert = present("alert_id") & (F.col("severity") == RISK_SEVERITY)
    alerts = plant.raw("alerts").filter(
        _days_before(period, RISK_DAYS).covers("triggered_at")
    )
    schedules = plant.clean("maintenance_schedules").filter(
        period.covers("scheduled_date")
    )
    downtime_logs = plant.clean("maintenance_logs").filter(F.col("downtime_hours") > 0)
    machines = (
        get_machine_lines(plant.raw("machines"))
        .join(
            aggregate_by_key(
                alerts.filter(is_risk_alert), "machine_id", risk=F.lit(True)
            ),
            "machine_id",
            "left",
        )
        .join(
            aggregate_by_key(schedules, "machine_id", due=F.min("scheduled_date")),
            "machine_id",
            "left",
        )
        .filter(present("risk") | present("due"))
        .join(
            aggregate_by_key(
                downtime_logs, "machine_id", hours=F.avg("downtime_hours")
            ),
            "machine_id",
            "left",
        )
    )
    lines = aggregate_by_key(
        plant.raw("production_lines"), "line_id", factory_id=F.min("factory_id")
    )
    machines = lookup(
        lookup(machines, lines, "line_id"), _hourly_output(plant, period), "line_id"
    )

    def estimate_loss(day: Column) -> Column:
        in_risk_window = F.datediff(day, F.lit(period.first_day)) < RISK_DAYS
        in_due_window = F.abs(F.datediff(day, "due")) <= LEEWAY_DAYS
        is_feasible = F.when(F.col("risk"), in_risk_window).otherwise(in_due_window)
        hours = F.coalesce("hours", F.lit(DEFAULT_STOP_HOURS))
        return F.when(is_feasible, hours * or_zero(F.col("pace")[F.weekday(day)]))

    reason = F.when(F.col("risk"), "at_risk").otherwise("due").alias("reason")
    losses = F.transform(F.lit(period.days), estimate_loss).alias("losses")
    return machines.select("machine_id", reason, "factory_id", losses)


def working_days(roster: DataFrame, operators: DataFrame, period: Period) -> DataFrame:
    """Return each known operator's ``slots`` per factory and zero-based ``day`` of the period."""
    is_available = (
        present("factory_id") & period.covers("work_date") & (F.col("job_slots") > 0)
    )
    day = F.datediff("work_date", F.lit(period.first_day)).alias("day")
    return (
        roster.filter(is_available)
        .groupBy("factory_id", day, "operator_id")
        .agg(F.least(F.max("job_slots"), F.lit(_UNLIMITED)).alias("slots"))
        .join(operators, "operator_id", "left_semi")
    )


def assign_days(
    candidates: DataFrame, shifts: DataFrame, num_days: int, shard_machines: int
) -> DataFrame:
    """Return the assigned ``day`` for each machine_id that can be scheduled.

    Unscheduled machines go to a dummy bin with unlimited capacity. Its penalty exceeds what any
    sequence of reassignments between days could save, and is doubled for at-risk machines.
    """
    max_losses = aggregate_by_key(
        candidates, "factory_id", top=F.max(F.array_max("losses"))
    )
    cost_unit = F.when(F.col("top") > 0, F.col("top")).otherwise(1.0) / (
        _MAX_COST // num_days
    )
    costs = F.transform("losses", lambda loss: F.ceil(loss / cost_unit))
    penalty = F.when(F.col("reason") == "at_risk", 4 * _MAX_COST).otherwise(
        2 * _MAX_COST
    )
    items = lookup(candidates, max_losses, "factory_id", how="inner").select(
        F.col("factory_id").alias("group"),
        F.col("machine_id").alias("item"),
        F.array_append(costs, penalty).alias("prices"),
    )
    daily_slots = (
        or_zero(F.sum(F.when(F.col("day") == day, F.col("slots"))))
        for day in range(num_days)
    )
    capacity = F.array(*daily_slots, F.lit(_UNLIMITED)).alias("room")
    capacities = shifts.groupBy(F.col("factory_id").alias("group")).agg(capacity)
    scheduled = assign(items, capacities, shard_machines).filter(
        F.col("place") < num_days
    )
    return scheduled.selectExpr("item AS machine_id", "int(place) AS day")


def assign_technicians(scheduled: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add ``operator_id`` by filling technicians' slots in order, per factory and day."""
    group_keys = ["factory_id", "day"]
    demand = scheduled.groupBy(group_keys).agg(F.count("*").alias("visits"))
    cumulative_slots = running_sum(
        shifts, group_keys, ["operator_id"], "last", F.col("slots")
    )
    first_slot = F.col("last") - F.col("slots") + 1
    last_slot = F.least("last", "visits")
    required_shifts = lookup(cumulative_slots, demand, *group_keys, how="inner").filter(
        first_slot <= last_slot
    )
    slots = required_shifts.withColumn(
        "turn", F.explode(F.sequence(first_slot, last_slot))
    )
    return with_row_number(scheduled, group_keys, ["machine_id"], "turn").join(
        slots, [*group_keys, "turn"]
    )


def plan_maintenance_work(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period.starting(date(2025, 4, 1), days=14),
    shard_machines: int = SHARD_ITEMS,
) -> DataFrame:
    """Assign a date and a technician to due and at-risk machines, minimizing lost output.

    At-risk machines are scheduled in the first week, and due machines within ``LEEWAY_DAYS`` of
    their earliest due date in the period. ``technician_roster`` defines technician locations and
    capacity. Machines that cannot be scheduled have a null date, operator and loss.
    """
    plant = open_plant(spark, data_dir)
    roster = Delivery(spark, data_dir).planning(TECHNICIAN_ROSTER)
    candidates = materialize(find_maintenance_candidates(plant, period), "visits")
    shifts = materialize(
        working_days(roster, plant.raw("operators"), period), "working-days"
    )
    assigned_days = assign_days(candidates, shifts, len(period.days), shard_machines)
    planned = assign_technicians(
        materialize(candidates.join(assigned_days, "machine_id"), "booked"), shifts
    )
    planned = planned.select(
        "machine_id",
        F.date_add(F.lit(period.first_day), "day").alias("planned_date"),
        "operator_id",
        F.col("losses")[F.col("day")].alias("lost_units"),
    )
    return candidates.drop("losses").join(planned, "machine_id", "left")
