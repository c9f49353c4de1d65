"""Master data deduplicated by id, for lookups that must not fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import alias_columns, present


def aggregate_by_key(master: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return one row per non-null ``key``, resolving conflicting duplicates with ``aggregates``."""
    return master.filter(present(key)).groupBy(key).agg(*alias_columns(aggregates))


def get_sensor_limits(sensors: DataFrame) -> DataFrame:
    """Return the minimum lower_limit and maximum upper_limit for each sensor_id."""
    lower = F.min("min_threshold")
    upper = F.max("max_threshold")
    return aggregate_by_key(sensors, "sensor_id", lower_limit=lower, upper_limit=upper)


def get_machine_lines(machines: DataFrame) -> DataFrame:
    """Return the minimum line_id for each machine_id."""
    return aggregate_by_key(machines, "machine_id", line_id=F.min("line_id"))


def get_order_products(orders: DataFrame) -> DataFrame:
    """Return the minimum product_code for each order_id."""
    return aggregate_by_key(orders, "order_id", product_code=F.min("product_code"))
