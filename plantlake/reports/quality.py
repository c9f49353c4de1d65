"""Reports on quality inspection results and their impact on production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import normalize_text, present, safe_divide
from plantlake.functions.times import Period
from plantlake.operators.cleaning import PLACEHOLDERS
from plantlake.operators.joins import join_null_safe, lookup, union_by_name
from plantlake.operators.masters import get_order_products
from plantlake.operators.running import running_sum
from plantlake.plant import open_plant
from plantlake.session import materialize


def _count_failed_checks() -> Column:
    return F.count_if(~F.col("check_passed")).alias("failed_checks")


def quality_problem_orders(
    spark: SparkSession, data_dir: str, year: int = 2025, threshold_pct: float = 5.0
) -> DataFrame:
    """Return orders and products whose mean defect rate in a year exceeds ``threshold_pct``.

    Results are sorted by descending defect rate. Each check counts once per matching ``dim_order``
    row, reproducing the fan-out of a direct join.
    """
    plant = open_plant(spark, data_dir)
    columns = (
        "order_sk",
        "product_sk",
        "defects_found",
        "defect_rate_pct",
        "check_passed",
    )
    problem_orders = (
        plant.fact("fact_quality", *columns, period=Period.of_year(year))
        .filter(present("order_sk", "product_sk"))
        .groupBy("order_sk", "product_sk")
        .agg(
            F.sum("defects_found").alias("defects"),
            F.avg("defect_rate_pct").alias("avg_defect_rate"),
            _count_failed_checks(),
        )
        .filter(F.round("avg_defect_rate", 9) > threshold_pct)
    )
    order_counts = plant.dimension("dim_order").groupBy("order_sk", "order_id").count()
    problem_orders = lookup(problem_orders, order_counts, "order_sk")
    enriched = lookup(problem_orders, plant.dimension("dim_product"), "product_sk")
    return enriched.select(
        "order_id",
        "product_code",
        (F.col("defects") * F.col("count")).alias("total_defects"),
        "avg_defect_rate",
        (F.col("failed_checks") * F.col("count")).alias("failed_checks"),
    ).orderBy(F.desc("avg_defect_rate"))


def quality_production_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inspection results and defective production units for each order."""
    plant = open_plant(spark, data_dir)
    combined = union_by_name(
        plant.fact("fact_quality", "order_sk", "check_passed", "defect_rate_pct"),
        plant.fact("fact_production", "order_sk", "units_produced", "units_defective"),
    )
    orders = (
        combined.filter(present("order_sk"))
        .groupBy("order_sk")
        .agg(
            F.count("check_passed").alias("checks"),
            _count_failed_checks(),
            F.avg("defect_rate_pct").alias("avg_defect_rate"),
            F.sum("units_produced").alias("units_produced"),
            F.sum("units_defective").alias("lost_units"),
        )
    )
    return orders.withColumn(
        "lost_pct", safe_divide(100.0 * F.col("lost_units"), "units_produced")
    )


def quality_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a p-chart per line, flagging days with a sampled defect rate above the 3-sigma limit."""
    checks = open_plant(spark, data_dir).clean("quality_checks")
    sample_size = F.col("sample_size")
    is_valid = (sample_size > 0) & F.col("defects_found").between(0, sample_size)
    daily_totals = (
        checks.filter(present("line_id", "check_date") & is_valid)
        .groupBy("line_id", "check_date")
        .agg(
            F.sum("sample_size").alias("sampled"),
            F.sum("defects_found").alias("defects"),
        )
    )
    window = Window.partitionBy("line_id")
    centre = F.col("centre")
    upper_limit = centre + 3 * F.sqrt(centre * (1 - centre) / F.col("sampled"))
    return (
        daily_totals.withColumn("defect_share", F.col("defects") / F.col("sampled"))
        .withColumn(
            "centre", F.sum("defects").over(window) / F.sum("sampled").over(window)
        )
        .withColumn("upper_limit", F.least(upper_limit, F.lit(1.0)))
        .withColumn(
            "out_of_control", F.col("defect_share") - F.col("upper_limit") > 1e-9
        )
    )


def operator_work_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inspections and maintenance work by operator certification level."""
    plant = open_plant(spark, data_dir)
    operators = plant.dimension("dim_operator")
    combined = union_by_name(
        operators.select("operator_sk", "certification_level"),
        plant.fact("fact_quality", "operator_sk", "check_passed", "defect_rate_pct"),
        plant.fact("fact_maintenance", "operator_sk", "labor_hours"),
    )
    per_operator = (
        combined.filter(present("operator_sk"))
        .groupBy("operator_sk")
        .agg(
            F.min("certification_level").alias("certification_level"),
            F.count("check_passed").alias("checks"),
            _count_failed_checks(),
            F.sum("defect_rate_pct").alias("rate_total"),
            F.count("defect_rate_pct").alias("rated"),
            F.count("labor_hours").alias("maintenance_jobs"),
            F.sum("labor_hours").alias("labor_hours"),
        )
    )
    return per_operator.groupBy("certification_level").agg(
        F.count("*").alias("operator_count"),
        F.sum("checks").alias("checks"),
        F.sum("failed_checks").alias("failed_checks"),
        safe_divide(F.sum("rate_total"), F.sum("rated")).alias("avg_defect_rate"),
        F.sum("maintenance_jobs").alias("maintenance_jobs"),
        F.sum("labor_hours").alias("labor_hours"),
    )


def defect_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defect type's share per product, accumulated in descending order of frequency.

    Use this to prioritize the few types that account for most defects. ``uncorrected`` counts
    defects with no recorded corrective action. Defects from unknown orders have a null product.
    """
    plant = open_plant(spark, data_dir)
    products = get_order_products(plant.raw("production_orders"))
    is_uncorrected = (
        F.col("corrective_action") == PLACEHOLDERS["defects"]["corrective_action"]
    )
    type_counts = (
        lookup(plant.clean("defects"), products, "order_id")
        .groupBy("product_code", normalize_text("defect_type").alias("defect_type"))
        .agg(
            F.count("*").alias("defects"),
            F.count_if(is_uncorrected).alias("uncorrected"),
        )
    )
    type_counts = materialize(type_counts, "defect-kinds")
    totals = type_counts.groupBy("product_code").agg(F.sum("defects").alias("total"))
    defects = F.col("defects")
    order_by = ["fewer", "defect_type"]
    ranked = type_counts.withColumn("fewer", -defects)
    ranked = running_sum(ranked, ["product_code"], order_by, "so_far", defects)
    return join_null_safe(ranked, totals, ["product_code"], "left").selectExpr(
        *type_counts.columns,
        "defects / total AS share",
        "so_far / total AS cumulative_share",
    )
