"""Single-table refresh jobs. Each writes a new version to the lake and returns the stored data.

If ``lake_dir`` is omitted, the lake is created in a new directory in the shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.operators.cleaning import CLEANERS
from plantlake.operators.dimensions import SOURCED_DIMENSIONS
from plantlake.operators.facts import FACTS
from plantlake.plant import DeliveredPlant
from plantlake.sources.delivery import Delivery
from plantlake.sources.layers import Lake


def refresh_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    """Clean one table from a delivery and write it to the processed layer."""
    cleaned_df = CLEANERS[name](Delivery(spark, data_dir).table(name))
    return Lake.at(spark, lake_dir).processed.write(name, cleaned_df)


def refresh_dimension(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    """Build and write one dimension from the source columns available in the delivery."""
    dimension = SOURCED_DIMENSIONS[name]
    delivery = Delivery(spark, data_dir)
    raw_df = delivery.find(dimension.source)
    if raw_df is None:
        raw_df = delivery.table(dimension.source)
    dimension_df = dimension.build(CLEANERS[dimension.source](raw_df))
    return Lake.at(spark, lake_dir).output.write(name, dimension_df)


def refresh_fact(
    spark: SparkSession, data_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    """Build and write one fact table and the dimensions whose generated keys it references."""
    fact = FACTS[name]
    plant = DeliveredPlant(Delivery(spark, data_dir))
    output_layer = Lake.at(spark, lake_dir).output
    dimensions = {
        dimension: plant.dimension(dimension) for dimension in fact.dimensions
    }
    for dimension in fact.numbered_dimensions:
        dimensions[dimension] = output_layer.write(dimension, dimensions[dimension])
    dimension_versions = {
        dimension: output_layer.newest(dimension)
        for dimension in fact.numbered_dimensions
    }
    fact_df = fact.build(plant.clean(fact.source), dimensions.__getitem__)
    return output_layer.write(name, fact_df, keyed_with=dimension_versions)


def clean_sensor_readings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings and drop null ids. Timestamps remain strings, parseable or not."""
    return refresh_clean(spark, data_dir, lake_dir, "sensor_readings")


def clean_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate alerts, drop null ids and fill in acknowledgement, resolver and status."""
    return refresh_clean(spark, data_dir, lake_dir, "alerts")


def clean_defects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the latest defect records, filling missing corrective actions with a placeholder."""
    return refresh_clean(spark, data_dir, lake_dir, "defects")


def clean_maintenance_logs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate maintenance logs, drop null ids and fill missing parts with a placeholder."""
    return refresh_clean(spark, data_dir, lake_dir, "maintenance_logs")


def clean_quality_checks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate quality checks, drop null ids and fill missing notes with a placeholder."""
    return refresh_clean(spark, data_dir, lake_dir, "quality_checks")


def dim_factory(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the factory dimension with location, region and manager, keyed by factory id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_factory")


def dim_production_line(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the production line dimension with factory and capacity, keyed by line id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_production_line")


def dim_machine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the machine dimension with line, make and operating hours, keyed by machine id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_machine")


def dim_sensor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the sensor dimension with unit and thresholds, keyed by sensor id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_sensor")


def dim_shift(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the shift dimension from the latest shifts and their hours, keyed by shift id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_shift")


def dim_operator(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the operator dimension with role and certification, keyed by operator id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_operator")


def dim_order(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the order dimension from production orders of any status, keyed by order id."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_order")


def dim_product(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the product dimension from product codes on orders, with ascending surrogate keys."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_product")


def dim_alert_type(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the alert type dimension, with one row per alert type and severity.

    Each row has a surrogate key, a category and a flag for whether acknowledgement is required.
    """
    return refresh_dimension(spark, data_dir, lake_dir, "dim_alert_type")


def dim_maintenance_type(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the maintenance type dimension from maintenance logs, with ascending surrogate keys."""
    return refresh_dimension(spark, data_dir, lake_dir, "dim_maintenance_type")


def fact_sensor_readings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one fact row per reading, with date, hour, sensor, machine and line foreign keys."""
    return refresh_fact(spark, data_dir, lake_dir, "fact_sensor_readings")


def fact_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one fact row per alert, with time to resolution and acknowledgement status."""
    return refresh_fact(spark, data_dir, lake_dir, "fact_alerts")


def fact_production(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one fact row per shift output record of a line, with order target and cycle time."""
    return refresh_fact(spark, data_dir, lake_dir, "fact_production")


def fact_quality(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one fact row per quality check, with defect rate and pass/fail result."""
    return refresh_fact(spark, data_dir, lake_dir, "fact_quality")


def fact_maintenance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one fact row per maintenance event, with the technician parsed from free text."""
    return refresh_fact(spark, data_dir, lake_dir, "fact_maintenance")
