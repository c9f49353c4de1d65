"""Production output, efficiency and order fulfilment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present, safe_divide, sums
from plantlake.functions.times import Period, fiscal_period, key_to_date
from plantlake.operators.dimensions import is_weekend
from plantlake.operators.joins import lookup
from plantlake.operators.masters import aggregate_by_key
from plantlake.operators.running import running_sum
from plantlake.plant import open_plant
from plantlake.schemas import SHIFT_MINUTES
from plantlake.session import materialize

_UNIT_COLUMNS = ("units_produced", "units_defective")


def production_kpis_by_line(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Aggregate a year's units, defects and mean efficiency by factory name and line."""
    plant = open_plant(spark, data_dir)
    columns = ("factory_sk", "line_sk", *_UNIT_COLUMNS, "efficiency_percentage")
    production = plant.fact("fact_production", *columns, period=Period.of_year(year))
    return (
        lookup(production, plant.dimension("dim_factory"), "factory_sk", how="inner")
        .groupBy(F.lit(year).alias("year"), "factory_name", "line_sk")
        .agg(
            F.sum("units_produced").alias("total_units"),
            F.sum("units_defective").alias("total_defects"),
            F.avg("efficiency_percentage").alias("avg_eff"),
        )
    )


def production_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's daily units and 7-day moving average, skipping days with no records."""
    output = open_plant(spark, data_dir).clean("production_output")
    daily_units = (
        output.filter(present("line_id", "production_date", "units_produced"))
        .groupBy("line_id", "production_date")
        .agg(F.sum("units_produced").alias("units"))
    )
    window = (
        Window.partitionBy("line_id")
        .orderBy(F.unix_date("production_date"))
        .rangeBetween(-6, 0)
    )
    return daily_units.withColumns(
        {
            "days_in_window": F.count("*").over(window),
            "units_7d": F.sum("units").over(window),
        }
    ).withColumn("avg_units_7d", F.col("units_7d") / F.col("days_in_window"))


def line_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly overall equipment effectiveness (OEE): availability * performance * quality.

    Factors are not capped at 100%, so incorrect capacity or downtime values remain visible.
    """
    plant = open_plant(spark, data_dir)
    monthly_output = (
        plant.clean("production_output")
        .filter(
            present("line_id", "production_date", *_UNIT_COLUMNS, "downtime_minutes")
        )
        .groupBy("line_id", F.trunc("production_date", "month").alias("month_start"))
        .agg(
            (F.count("*") * SHIFT_MINUTES).alias("planned_minutes"),
            F.sum(SHIFT_MINUTES - F.col("downtime_minutes")).alias("run_minutes"),
            *sums(*_UNIT_COLUMNS),
        )
    )
    lines = plant.raw("production_lines")
    capacities = aggregate_by_key(
        lines, "line_id", capacity=F.max("capacity_units_hour")
    )
    produced = F.col("units_produced")
    capacity = F.col("capacity")
    minutes = F.col("run_minutes")
    factors = lookup(monthly_output, capacities, "line_id").select(
        "line_id",
        "month_start",
        "planned_minutes",
        "run_minutes",
        (minutes / F.col("planned_minutes")).alias("availability"),
        F.when(capacity > 0, safe_divide(produced, capacity * minutes / 60)).alias(
            "performance"
        ),
        safe_divide(produced - F.col("units_defective"), produced).alias("quality"),
    )
    return factors.withColumn("oee", F.expr("availability * performance * quality"))


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize output by factory, shift and weekend flag, with the factory's mean efficiency."""
    plant = open_plant(spark, data_dir)
    keys = ("date_sk", "factory_sk", "shift_sk")
    measures = (
        "units_produced",
        "downtime_minutes",
        "efficiency_percentage",
        "cycle_time_avg",
    )
    shift_stats = (
        plant.fact("fact_production", *keys, *measures)
        .filter(present(*keys))
        .groupBy(
            "factory_sk", "shift_sk", is_weekend(key_to_date()).alias("is_weekend")
        )
        .agg(
            F.count("*").alias("output_rows"),
            *sums("units_produced", "downtime_minutes"),
            F.sum("efficiency_percentage").alias("efficiency"),
            F.count("efficiency_percentage").alias("rated"),
            F.avg("cycle_time_avg").alias("avg_cycle_time"),
        )
    )
    names = aggregate_by_key(
        plant.dimension("dim_shift"), "shift_sk", shift_name=F.min("shift_name")
    )
    window = Window.partitionBy("factory_sk")
    factory_mean = safe_divide(
        F.sum("efficiency").over(window), F.sum("rated").over(window)
    )
    return lookup(shift_stats, names, "shift_sk").select(
        "factory_sk",
        "shift_sk",
        "is_weekend",
        "shift_name",
        "output_rows",
        "units_produced",
        "downtime_minutes",
        safe_divide("efficiency", "rated").alias("avg_efficiency"),
        "avg_cycle_time",
        factory_mean.alias("factory_efficiency"),
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's fill rate, completion date and days late from non-defective units."""
    plant = open_plant(spark, data_dir)
    target_aggs = {
        name: F.max(name) for name in ("quantity_ordered", "target_end_date")
    }
    orders = aggregate_by_key(plant.raw("production_orders"), "order_id", **target_aggs)
    daily_units = (
        plant.clean("production_output")
        .filter(present("order_id"))
        .groupBy("order_id", "production_date")
        .agg(
            F.sum(or_zero("units_produced") - or_zero("units_defective")).alias("good")
        )
    )
    window = Window.partitionBy("order_id").orderBy("production_date")
    running_total = F.sum(F.when(present("production_date"), F.col("good"))).over(
        window
    )
    ordered = F.col("quantity_ordered")
    filled_on = F.when(
        (ordered > 0) & (F.col("dated_total") >= ordered), F.col("production_date")
    )
    return (
        orders.join(
            daily_units.withColumn("dated_total", running_total), "order_id", "left"
        )
        .groupBy("order_id", *target_aggs)
        .agg(
            or_zero(F.sum("good")).alias("good_units"),
            F.min(filled_on).alias("completed_date"),
        )
        .select(
            "order_id",
            *target_aggs,
            "good_units",
            safe_divide("good_units", ordered).alias("fill_rate"),
            "completed_date",
            F.datediff("completed_date", "target_end_date").alias("days_late"),
        )
    )


def product_yield_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by ascending yield per fiscal quarter, with the previous quarter's yield."""
    plant = open_plant(spark, data_dir)
    yields = (
        plant.fact("fact_production", "date_sk", "product_sk", *_UNIT_COLUMNS)
        .filter(
            present("date_sk", "product_sk", "units_defective")
            & (F.col("units_produced") > 0)
        )
        .groupBy(F.trunc(key_to_date(), "quarter").alias("quarter"), "product_sk")
        .agg(*sums(*_UNIT_COLUMNS))
        .withColumn(
            "yield_rate", F.expr("(units_produced - units_defective) / units_produced")
        )
    )
    window = Window.partitionBy("product_sk").orderBy("quarter")
    is_consecutive = F.lag("quarter").over(window) == F.add_months("quarter", -3)
    previous_yield = F.when(is_consecutive, F.lag("yield_rate").over(window))
    yields = materialize(yields.withColumn("previous_yield", previous_yield), "yields")

    # Rank with a running sum to avoid a skewed window: one quarter holds nearly all products.
    yield_counts = yields.groupBy("quarter", "yield_rate").count()
    yield_counts = running_sum(
        yield_counts, ["quarter"], ["yield_rate"], "up_to_here", F.col("count")
    )
    ranked = lookup(yields, yield_counts, "quarter", "yield_rate")
    return lookup(ranked, plant.dimension("dim_product"), "product_sk").select(
        fiscal_period("quarter").alias("fiscal_period"),
        "product_code",
        *_UNIT_COLUMNS,
        "yield_rate",
        (F.col("up_to_here") - F.col("count") + 1).cast("int").alias("yield_rank"),
        "previous_yield",
    )


def plant_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly production totals to line, factory, region and company level."""
    plant = open_plant(spark, data_dir)
    columns = (
        "date_sk",
        "factory_sk",
        "line_sk",
        "order_sk",
        *_UNIT_COLUMNS,
        "efficiency_percentage",
    )
    production = plant.fact("fact_production", *columns).filter(present("date_sk"))
    # Pre-aggregate by order and line so the four grouping sets do not expand every shift row.
    order_totals = production.groupBy(
        F.trunc(key_to_date(), "month").alias("month_start"),
        "factory_sk",
        "line_sk",
        "order_sk",
    ).agg(
        F.count("*").alias("output_rows"),
        *sums(*_UNIT_COLUMNS, "efficiency_percentage"),
        F.count("efficiency_percentage").alias("rated"),
    )
    regions = aggregate_by_key(
        plant.dimension("dim_factory"), "factory_sk", region=F.min("region")
    )
    hierarchy = ["month_start", "region", "factory_sk", "line_sk"]
    level = F.lit(["line", "factory", "region", "all"])[F.bit_count(F.grouping_id())]
    totals = (
        lookup(order_totals, regions, "factory_sk")
        .groupingSets([hierarchy[:depth] for depth in (4, 3, 2, 1)], *hierarchy)
        .agg(
            level.alias("level"),
            *sums("output_rows"),
            F.count_distinct("order_sk").alias("order_count"),
            *sums(*_UNIT_COLUMNS),
            safe_divide(F.sum("efficiency_percentage"), F.sum("rated")).alias(
                "avg_efficiency"
            ),
        )
    )
    return totals.select(
        "month_start", "level", *totals.drop("month_start", "level").columns
    )
