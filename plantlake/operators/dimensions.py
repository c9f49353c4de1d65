"""The twelve dimensions of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.times import CALENDAR, Period, date_key, fiscal_period
from plantlake.operators.joins import join_null_safe
from plantlake.operators.running import with_row_number
from plantlake.schemas import RAW_TABLES

# Labels for the four six-hour periods starting at midnight, and the peak activity hours.
TIMES_OF_DAY = ("Night", "Morning", "Afternoon", "Evening")
PEAK_HOURS = (6, 7, 8, 9, 17, 18, 19, 20)

# Maps a keyword in the alert type name to its category. The first matching entry is used.
ALERT_CATEGORIES = {
    "threshold": "Quality",
    "quality": "Environmental",
    "machine": "Mechanical",
    "offline": "Electrical",
}
DEFAULT_ALERT_CATEGORY = "Operational"

# Severities that require acknowledgement.
URGENT_SEVERITIES = ("critical", "high")


def date_dimension(spark: SparkSession, calendar: Period = CALENDAR) -> DataFrame:
    """Build the date dimension, one row per day. Uses ISO weeks; ``day_of_week`` 1 is Sunday."""
    offsets = spark.range(len(calendar.days), numPartitions=1)
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return offsets.select(
        date_key(day).alias("date_sk"),
        day.alias("date_actual"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        is_weekend(day).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        fiscal_period(day).alias("fiscal_period"),
    )


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension, one row per hour of the day."""
    hour = F.col("id")
    return spark.range(24, numPartitions=1).select(
        hour.cast("int").alias("time_sk"),
        hour.alias("hour_of_day"),
        F.lit(0).alias("minute_of_hour"),
        F.lit(list(TIMES_OF_DAY))[(hour / 6).cast("int")].alias("time_of_day"),
        F.lit(["AM", "PM"])[(hour / 12).cast("int")].alias("period_am_pm"),
        F.format_string("%02d:00 - %02d:59", hour, hour).alias("hour_band"),
        hour.isin(*PEAK_HOURS).alias("is_peak_hour"),
    )


@dataclass(frozen=True)
class MasterDimension:
    """A dimension that copies a master table and reuses its natural key as the surrogate key.

    Configured columns missing from the source are skipped. Empty ``columns`` selects all columns.
    """

    source: str
    key: str
    natural_key: str
    columns: tuple[str, ...] = ()

    @classmethod
    def of(cls, source: str, key: str) -> MasterDimension:
        """Create a dimension with all declared columns of a raw table."""
        table = RAW_TABLES[source]
        return cls(source, key, table.id_column, tuple(table.columns))

    def build(self, df: DataFrame) -> DataFrame:
        selected_cols = [
            name for name in self.columns or df.columns if name in df.columns
        ]
        return df.select(F.col(self.natural_key).alias(self.key), *selected_cols)


@dataclass(frozen=True)
class NumberedDimension:
    """A dimension of distinct column values, with surrogate keys from 1 in ascending order.

    Null is a valid member and sorts first. ``members`` maps source columns to dimension columns.
    """

    source: str
    key: str
    members: Mapping[str, str]
    attributes: Callable[[], dict[str, Column]] = dict

    def build(self, df: DataFrame) -> DataFrame:
        return self._numbered(self._members_in(df), after=0)

    def newcomers(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return members missing from ``existing_df``, with keys continuing from its maximum."""
        members = self._members_in(df)
        new_members = join_null_safe(
            members, existing_df.select(members.columns), members.columns, "left_anti"
        )
        return self._numbered(
            new_members, after=existing_df.agg(F.max(self.key)).first()[0] or 0
        )

    def _members_in(self, df: DataFrame) -> DataFrame:
        return df.select(*self.members).distinct().toDF(*self.members.values())

    def _numbered(self, members: DataFrame, after: int) -> DataFrame:
        numbered_df = with_row_number(members, [], members.columns, self.key)
        surrogate_key = (after + F.col(self.key)).cast("int").alias(self.key)
        return numbered_df.select(surrogate_key, *members.columns).withColumns(
            self.attributes()
        )


def requires_ack(severity_col: str) -> Column:
    return F.coalesce(F.col(severity_col).isin(*URGENT_SEVERITIES), F.lit(False))


def _alert_type_attributes() -> dict[str, Column]:
    name = F.col("alert_type_name")
    matches = (
        F.when(name.contains(keyword), label)
        for keyword, label in ALERT_CATEGORIES.items()
    )
    return {
        "category": F.coalesce(*matches, F.lit(DEFAULT_ALERT_CATEGORY)),
        "requires_ack": requires_ack("severity_level"),
    }


def _product_attributes() -> dict[str, Column]:
    """Return default product attributes, since the source has no product master."""
    return {
        "product_name": F.col("product_code"),
        "unit_of_measure": F.lit("units"),
        "priority_default": F.lit("medium"),
    }


MASTER_DIMENSIONS = {
    "dim_factory": MasterDimension.of("factories", "factory_sk"),
    "dim_production_line": MasterDimension.of("production_lines", "line_sk"),
    "dim_machine": MasterDimension.of("machines", "machine_sk"),
    "dim_sensor": MasterDimension.of("sensors", "sensor_sk"),
    "dim_shift": MasterDimension.of("shifts", "shift_sk"),
    "dim_operator": MasterDimension.of("operators", "operator_sk"),
    "dim_order": MasterDimension.of("production_orders", "order_sk"),
}

NUMBERED_DIMENSIONS = {
    "dim_product": NumberedDimension(
        "production_orders",
        "product_sk",
        {"product_code": "product_code"},
        _product_attributes,
    ),
    "dim_alert_type": NumberedDimension(
        "alerts",
        "alert_type_sk",
        {"alert_type": "alert_type_name", "severity": "severity_level"},
        _alert_type_attributes,
    ),
    "dim_maintenance_type": NumberedDimension(
        "maintenance_logs", "maint_type_sk", {"maintenance_type": "maint_type_name"}
    ),
}

# The dimensions built from a processed table, and the names of all twelve dimensions.
SOURCED_DIMENSIONS = MASTER_DIMENSIONS | NUMBERED_DIMENSIONS
DIMENSION_NAMES = ("dim_date", "dim_time", *SOURCED_DIMENSIONS)


def build_dimension(
    spark: SparkSession,
    name: str,
    load_table: Callable[[str], DataFrame],
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Build the named dimension. ``load_table`` returns a processed table by name."""
    if name == "dim_date":
        return date_dimension(spark, calendar)
    if name == "dim_time":
        return time_dimension(spark)
    dimension = SOURCED_DIMENSIONS[name]
    return dimension.build(load_table(dimension.source))
