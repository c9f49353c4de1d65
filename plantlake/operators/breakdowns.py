"""Machine breakdowns derived from the maintenance logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import present
from plantlake.schemas import BREAKDOWN_REPAIR_TYPE


def is_breakdown_repair() -> Column:
    """Return whether a maintenance log records a breakdown repair."""
    return F.col("maintenance_type").eqNullSafe(BREAKDOWN_REPAIR_TYPE)


def days_before_breakdowns(logs: DataFrame, horizon_days: int) -> DataFrame:
    """Return ``lead_days`` for each machine_id and day with a breakdown in the next ``horizon_days``.

    Exploding each breakdown into its few preceding days turns a range join into an equi-join.
    """
    repairs = logs.filter(
        is_breakdown_repair() & present("log_id", "machine_id", "performed_date")
    )
    return (
        repairs.withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .groupBy("machine_id", F.date_sub("performed_date", "lead").alias("day"))
        .agg(F.min("lead").alias("lead_days"))
    )
