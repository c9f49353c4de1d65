"""Snapshots of a delivery's tables as of the latest run."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import present
from plantlake.functions.times import CALENDAR
from plantlake.operators.joins import union_by_name
from plantlake.operators.versions import with_initial_version, get_latest_by_key
from plantlake.schemas import RAW_TABLES
from plantlake.sources.delivery import Delivery
from plantlake.sources.payloads import UnpackedPayloads


def _deduplicate_by_id(table: str, df: DataFrame) -> DataFrame:
    id_column = RAW_TABLES[table].id_column
    return get_latest_by_key(df.filter(present(id_column)), id_column).drop("version")


class CurrentTables:
    """The latest record per id for the given tables. Payloads are parsed once for all tables."""

    def __init__(self, delivery: Delivery, tables: Collection[str]) -> None:
        self._delivery = delivery
        self._unpacked = UnpackedPayloads(delivery.payloads(), only=tables)

    def last_run_day(self) -> date:
        """Return the latest run date, or the calendar's first day if there are no runs."""
        (run_date,) = self._delivery.payloads().agg(F.to_date(F.max("run_at"))).first()
        return run_date or CALENDAR.first_day

    def updated(self, table: str) -> DataFrame:
        """Return the exported table with the records from all runs upserted into it."""
        base_df = with_initial_version(self._delivery.table(table))
        return _deduplicate_by_id(
            table, union_by_name(self._records(table, slice(None)), base_df)
        )

    def last_delivered(self, table: str) -> DataFrame:
        """Return only the latest version of a table that each run delivers as a full snapshot."""
        return _deduplicate_by_id(table, self._records(table, slice(-1, None)))

    def _records(self, table: str, version_slice: slice) -> DataFrame:
        return self._unpacked.records(
            table, self._unpacked.versions.get(table, [])[version_slice]
        )
