"""Clean raw tables for the processed layer.

Exact duplicates and rows with a null id are dropped from every table. Conflicting rows that share
an id are all kept, as the correct one is unknown; the ``dim_key_violations`` report flags them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import pushdown_barrier, present
from plantlake.functions.times import readable_time
from plantlake.schemas import RAW_TABLES

Rule = Callable[[DataFrame], DataFrame]

# Fill values for null text columns in the processed layer.
PLACEHOLDERS = {
    "alerts": {"resolved_by": "unknown"},
    "defects": {"corrective_action": "Corrective action not taken"},
    "maintenance_logs": {"parts_replaced": "No parts replaced"},
    "quality_checks": {"notes": "No notes provided"},
}


@dataclass(frozen=True)
class TableCleaner:
    """Clean one table: drop null ids, deduplicate, fill nulls, cast types and apply rules.

    Deduplication runs before values change, so rows that become identical in a later step are all
    kept. A value that cannot be cast to its type in ``types`` becomes null.
    """

    id_column: str
    placeholders: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()

    def __call__(self, raw: DataFrame) -> DataFrame:
        df = raw.filter(present(self.id_column)).distinct()
        if self.placeholders:
            df = df.fillna(dict(self.placeholders))
        for name, column_type in self.types.items():
            df = df.withColumn(name, F.col(name).try_cast(column_type))
        for rule in self.rules:
            df = rule(df)
        return df

    def extended(self, *rules: Rule, **types: str) -> TableCleaner:
        """Return a copy of this cleaner with additional business rules and column types."""
        return replace(self, rules=self.rules + rules, types={**self.types, **types})


def settle_alert_handling(alerts: DataFrame) -> DataFrame:
    """Add ``alert_status`` and backfill a null ``acknowledged_at`` from ``resolved_at``."""
    status = (
        F.when(present("resolved_at"), "resolved")
        .when(present("acknowledged_at"), "acknowledged")
        .otherwise("pending")
    )
    return alerts.withColumns(
        {
            "acknowledged_at": F.coalesce("acknowledged_at", "resolved_at"),
            "alert_status": status,
        }
    )


_RULES = {"alerts": (settle_alert_handling,)}

CLEANERS: Mapping[str, TableCleaner] = {
    name: TableCleaner(
        table.id_column, PLACEHOLDERS.get(name, {}), rules=_RULES.get(name, ())
    )
    for name, table in RAW_TABLES.items()
}


def with_reading_time(readings: DataFrame, name: str = "reading_time") -> DataFrame:
    """Parse the ``timestamp`` string into column ``name``; unparseable values become null."""
    return readings.withColumn(name, pushdown_barrier(readable_time("timestamp")))
