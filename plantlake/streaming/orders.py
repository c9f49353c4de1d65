"""Streaming table of production orders, upserted from API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.functions.measures import present
from plantlake.operators.versions import with_initial_version, get_latest_by_key
from plantlake.schemas import PAYLOADS, RAW_TABLES
from plantlake.session import new_scratch_path
from plantlake.sources.delivery import Delivery
from plantlake.sources.keyed import KeyedTable
from plantlake.sources.payloads import table_records
from plantlake.streaming.runner import Pace, run_stream

_ORDERS = RAW_TABLES["production_orders"]


def stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest version of each order into a table seeded with the exported orders.

    Invalid responses yield no records and are ignored.
    """
    delivery = Delivery(spark, data_dir)
    state_dir = state_dir or new_scratch_path(spark, "live-orders")
    orders = KeyedTable(
        spark,
        f"{state_dir}/current_orders",
        f"{_ORDERS.ddl}, version string",
        "order_id",
        lambda df: get_latest_by_key(df.filter(present("order_id")), "order_id"),
    )
    if orders.stored.revision == 0:
        orders.upsert(with_initial_version(delivery.table(_ORDERS.name)))
    records = table_records(
        delivery.stream(PAYLOADS, pace.files_per_batch), _ORDERS.name
    )
    run_stream(records.drop("run_at"), orders.upsert, state_dir, pace)
    return orders.read()
