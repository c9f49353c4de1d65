"""The five fact tables of the star schema.

Each fact is defined by its cleaned events, derived measures and dimension lookups. Unmatched events
are kept with a null foreign key. Duplicate ids in a master dimension cause join fan-out, producing
one fact row per match.

Date and hour keys are computed without a join, and events are shuffled at most once per join
key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import alias_columns, or_zero, present, safe_divide
from plantlake.functions.times import CALENDAR, Period, utc_day, utc_hour
from plantlake.operators.cleaning import with_reading_time
from plantlake.operators.dimensions import DIMENSION_NAMES, NUMBERED_DIMENSIONS
from plantlake.operators.joins import lookup
from plantlake.schemas import SHIFT_MINUTES
from plantlake.session import fits_broadcast, is_small

# Loads a dimension by name.
DimensionLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DimensionLookup:
    """A join from events to a dimension, with join keys ``on`` and output columns ``gives``.

    ``members`` transforms the dimension to expose these columns, and ``then`` chains a lookup to
    its parent dimension. An ``optional`` lookup never fans out, so it is skipped when none of its
    columns are requested.
    """

    dimension: str
    on: tuple[str, ...]
    gives: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame] = lambda df: df
    then: DimensionLookup | None = None
    optional: bool = False

    @property
    def dimensions(self) -> set[str]:
        return {self.dimension, *(self.then.dimensions if self.then else ())}

    def is_broadcast(self, load_dim: DimensionLoader) -> bool:
        """Return whether Spark will broadcast every dimension in the lookup chain."""
        parents_broadcast = self.then is None or (
            is_small(load_dim(self.then.dimension)) and self.then.is_broadcast(load_dim)
        )
        return parents_broadcast and fits_broadcast(self._fitted(load_dim))

    def follow(self, df: DataFrame, load_dim: DimensionLoader) -> DataFrame:
        dim_df = self._fitted(load_dim)
        if self.then is None:
            return lookup(df, dim_df, *self.on)
        # Joining the two dimensions first saves a shuffle of the events if the parent is large.
        # With a small parent it would add one, as Spark cannot estimate the join size in advance.
        if is_small(load_dim(self.then.dimension)):
            return self.then.follow(lookup(df, dim_df, *self.on), load_dim)
        return lookup(df, self.then.follow(dim_df, load_dim), *self.on)

    def _fitted(self, load_dim: DimensionLoader) -> DataFrame:
        return self.members(load_dim(self.dimension)).select(*self.on, *self.gives)


@dataclass(frozen=True)
class Fact:
    """A fact table definition. The first column is its surrogate key."""

    source: str
    dated_by: str
    measures: Callable[[DataFrame], DataFrame]
    links: tuple[DimensionLookup, ...]
    columns: tuple[str, ...]

    @property
    def dimensions(self) -> set[str]:
        """The dimensions required to build this fact."""
        return {name for dim_lookup in self.links for name in dim_lookup.dimensions}

    @property
    def numbered_dimensions(self) -> set[str]:
        """The required dimensions whose surrogate keys are not stable across rebuilds."""
        return self.dimensions & NUMBERED_DIMENSIONS.keys()

    @property
    def foreign_keys(self) -> list[str]:
        return [name for name in self.columns[1:] if name.endswith("_sk")]

    def keeps_layout(self, load_dim: DimensionLoader) -> bool:
        """Return whether ``build`` preserves partitioning, i.e. no lookup needs a shuffle."""
        return all(dim_lookup.is_broadcast(load_dim) for dim_lookup in self.links)

    def measured(self, events: DataFrame, calendar: Period = CALENDAR) -> DataFrame:
        """Add the date key and measures to the events, without any dimension lookups."""
        df = self.measures(events)
        is_timestamp = (self.dated_by, "timestamp") in df.dtypes
        day = utc_day(self.dated_by) if is_timestamp else F.col(self.dated_by)
        return df.withColumn("date_sk", calendar.key_for(day))

    def build(
        self,
        events: DataFrame,
        load_dim: DimensionLoader,
        columns: Sequence[str] = (),
        calendar: Period = CALENDAR,
        first_key: int = 0,
    ) -> DataFrame:
        """Build the fact table, optionally limited to ``columns``.

        A surrogate key is generated unless the events supply one. Generated keys are unique and at
        least ``first_key``, but neither consecutive nor deterministic.
        """
        columns = columns or self.columns
        df = self._keyed(self.measured(events, calendar), load_dim, columns)
        surrogate_key = self.columns[0]
        if surrogate_key in columns and surrogate_key not in df.columns:
            df = df.withColumn(
                surrogate_key, first_key + F.monotonically_increasing_id()
            )
        return df.select(*columns)

    def subtotals(
        self,
        measures_df: DataFrame,
        load_dim: DimensionLoader,
        group_cols: Sequence[str],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Pre-aggregate ``measures_df``, then look up dimension keys on the much smaller result.

        Several ids can map to one surrogate key, so the result may not be unique on ``group_cols``.
        """
        join_keys = [
            name for dim_lookup in self._links_for(group_cols) for name in dim_lookup.on
        ]
        grain = [
            name
            for name in dict.fromkeys([*group_cols, *join_keys])
            if name in measures_df.columns
        ]
        aggregated_df = measures_df.groupBy(grain).agg(*alias_columns(aggregates))
        return self._keyed(aggregated_df, load_dim, group_cols).select(
            *group_cols, *aggregates
        )

    def _links_for(self, columns: Sequence[str]) -> list[DimensionLookup]:
        return [
            dim_lookup
            for dim_lookup in self.links
            if not dim_lookup.optional or set(dim_lookup.gives) & set(columns)
        ]

    def _keyed(
        self, df: DataFrame, load_dim: DimensionLoader, columns: Sequence[str]
    ) -> DataFrame:
        for dim_lookup in self._links_for(columns):
            df = dim_lookup.follow(df, load_dim)
        return df


def _make_column_renamer(**renames: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumnsRenamed(renames)


SENSOR_LOOKUP = DimensionLookup("dim_sensor", ("sensor_id",), ("sensor_sk",))
OPERATOR_LOOKUP = DimensionLookup("dim_operator", ("operator_id",), ("operator_sk",))
FACTORY_LOOKUP = DimensionLookup("dim_factory", ("factory_id",), ("factory_sk",))
LINE_LOOKUP = DimensionLookup("dim_production_line", ("line_id",), ("line_sk",))
LINE_FACTORY_LOOKUP = replace(
    LINE_LOOKUP, gives=("line_sk", "factory_id"), then=FACTORY_LOOKUP
)
MACHINE_LINE_LOOKUP = DimensionLookup(
    "dim_machine", ("machine_id",), ("machine_sk", "line_id"), then=LINE_LOOKUP
)
ORDER_LOOKUP = DimensionLookup("dim_order", ("order_id",), ("order_sk",))
ORDER_PRODUCT_CODE_LOOKUP = replace(ORDER_LOOKUP, gives=("order_sk", "product_code"))
ORDER_TARGET_LOOKUP = DimensionLookup(
    "dim_order",
    ("order_id",),
    ("product_code", "target_units"),
    _make_column_renamer(quantity_ordered="target_units"),
)
PRODUCT_LOOKUP = DimensionLookup(
    "dim_product", ("product_code",), ("product_sk",), optional=True
)
SHIFT_LOOKUP = DimensionLookup(
    "dim_shift",
    ("shift_id",),
    ("shift_sk",),
    lambda shifts: shifts.select("shift_id", "shift_sk").distinct(),
    optional=True,
)
ALERT_TYPE_LOOKUP = DimensionLookup(
    "dim_alert_type",
    ("alert_type", "severity_level"),
    ("alert_type_sk",),
    _make_column_renamer(alert_type_name="alert_type"),
    optional=True,
)
MAINTENANCE_TYPE_LOOKUP = DimensionLookup(
    "dim_maintenance_type",
    ("maintenance_type",),
    ("maintenance_type_sk",),
    _make_column_renamer(
        maint_type_name="maintenance_type", maint_type_sk="maintenance_type_sk"
    ),
    optional=True,
)


def _production_measures(output: DataFrame) -> DataFrame:
    """Add the average cycle time: shift run time in minutes per unit produced."""
    run_minutes = SHIFT_MINUTES - F.col("downtime_minutes").cast("double")
    return output.withColumn(
        "cycle_time_avg", safe_divide(run_minutes, "units_produced")
    )


def _quality_measures(checks: DataFrame) -> DataFrame:
    """Add the defect rate (0 without a sample) and pass flag (true only for an explicit pass)."""
    sample_size = F.col("sample_size")
    defect_rate = F.when(
        sample_size > 0, F.col("defects_found") / sample_size * 100
    ).otherwise(0.0)
    return checks.withColumns(
        {
            "operator_id": F.col("inspector_id"),
            "defect_rate_pct": defect_rate,
            "check_passed": F.lower("result").eqNullSafe("pass"),
        }
    )


def _reading_measures(readings: DataFrame) -> DataFrame:
    return with_reading_time(readings, "timestamp").withColumns(
        {
            "sensor_reading_sk": F.col("reading_id"),
            "time_sk": utc_hour("timestamp"),
            "quality_score": F.col("quality_score").try_cast("int"),
        }
    )


def parse_technician_id() -> Column:
    """Extract the operator id as the first number in the free-text ``performed_by`` column."""
    return F.regexp_substr("performed_by", F.lit("[0-9]+")).try_cast("bigint")


def _maintenance_measures(logs: DataFrame) -> DataFrame:
    """Add maintenance measures. Labour is not recorded, so machine downtime is used as a proxy."""
    return logs.withColumns(
        {
            "operator_id": parse_technician_id(),
            "cost_amount": F.col("cost"),
            "labor_hours": or_zero("downtime_hours"),
        }
    )


def _alert_measures(alerts: DataFrame) -> DataFrame:
    """Add alert measures. Resolution time has second precision; clock skew can make it negative."""
    resolution_seconds = F.unix_seconds("resolved_at") - F.unix_seconds("triggered_at")
    return alerts.withColumns(
        {
            "time_sk": utc_hour("triggered_at"),
            "resolution_time_min": resolution_seconds / 60,
            "acknowledged_flag": present("acknowledged_at") | present("resolved_at"),
            "severity_level": F.col("severity"),
        }
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


FACTS = {
    # The order target and key are separate lookups, so k rows for one order fan out to k * k rows.
    "fact_production": Fact(
        source="production_output",
        dated_by="production_date",
        measures=_production_measures,
        links=(
            ORDER_TARGET_LOOKUP,
            ORDER_LOOKUP,
            PRODUCT_LOOKUP,
            LINE_FACTORY_LOOKUP,
            SHIFT_LOOKUP,
        ),
        columns=_names(
            """production_sk date_sk factory_sk line_sk product_sk shift_sk order_sk units_produced
            units_defective downtime_minutes efficiency_percentage target_units cycle_time_avg"""
        ),
    ),
    "fact_quality": Fact(
        source="quality_checks",
        dated_by="check_date",
        measures=_quality_measures,
        links=(LINE_LOOKUP, ORDER_PRODUCT_CODE_LOOKUP, PRODUCT_LOOKUP, OPERATOR_LOOKUP),
        columns=_names(
            """quality_sk date_sk line_sk product_sk order_sk operator_sk sample_size
            defects_found defect_rate_pct check_passed"""
        ),
    ),
    "fact_sensor_readings": Fact(
        source="sensor_readings",
        dated_by="timestamp",
        measures=_reading_measures,
        links=(SENSOR_LOOKUP, MACHINE_LINE_LOOKUP),
        columns=_names(
            """sensor_reading_sk date_sk time_sk sensor_sk machine_sk line_sk timestamp value
            is_anomaly quality_score"""
        ),
    ),
    "fact_maintenance": Fact(
        source="maintenance_logs",
        dated_by="performed_date",
        measures=_maintenance_measures,
        links=(MACHINE_LINE_LOOKUP, MAINTENANCE_TYPE_LOOKUP, OPERATOR_LOOKUP),
        columns=_names(
            """maintenance_sk date_sk machine_sk line_sk maintenance_type_sk operator_sk
            cost_amount downtime_hours labor_hours"""
        ),
    ),
    "fact_alerts": Fact(
        source="alerts",
        dated_by="triggered_at",
        measures=_alert_measures,
        links=(SENSOR_LOOKUP, MACHINE_LINE_LOOKUP, ALERT_TYPE_LOOKUP),
        columns=_names(
            """alert_sk date_sk time_sk sensor_sk machine_sk line_sk alert_type_sk
            resolution_time_min acknowledged_flag severity_level"""
        ),
    ),
}

# The event time column of each event table.
EVENT_TIMES = {fact.source: fact.dated_by for fact in FACTS.values()}

# All seventeen tables of the star schema.
GOLD_TABLES = (*DIMENSION_NAMES, *FACTS)
