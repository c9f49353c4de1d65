"""Detect spikes in a line's defect rate and rank candidate root causes.

All candidates are scored on the same metric: the fraction of their adverse events during the spike
in excess of the expected count plus one standard deviation for noise. Adverse events are anomalies
for a sensor, and anomalies and alerts for a machine, with the candidate's own rate outside spikes
as the baseline. For a product or shift they are defective units, with the rest of the line during
the same spike as the baseline. To the extent that it is new to the line or its share of output has
grown, its expected rate is capped at the line's pre-spike rate. The ranking prioritizes
inspections; it does not establish causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present, safe_divide, sums
from plantlake.functions.times import CALENDAR, utc_day
from plantlake.operators.breakdowns import is_breakdown_repair
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.masters import get_machine_lines, get_order_products
from plantlake.operators.readings import timed
from plantlake.plant import Plant, open_plant
from plantlake.session import materialize

# A spike day has a statistically significant defect rate of at least SPIKE_FACTOR times baseline.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 5
SPIKE_FACTOR = 1.5

# Spike days at most this many days apart are merged into one spike.
MAX_GAP_DAYS = 2

# Pseudo-count of expected events added to each candidate, since small counts are weak evidence.
PRIOR_EVENTS = 5

# A breakdown during the spike raises the score by this fraction of (1 - score).
BREAKDOWN_WEIGHT = 0.5

_SPIKE_KEYS = ("line_id", "rise_start")
_CAUSE_KEYS = ("cause_type", "cause")


def detect_defect_spikes(output: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per spike, with its defect rate, baseline rate and inspection defect rate."""
    metric_cols = ("units_produced", "units_defective", "sample_size", "defects_found")
    is_valid_check = F.col("defects_found").between(0, F.col("sample_size"))
    daily_totals = (
        union_by_name(
            output, checks.filter(is_valid_check).withColumnRenamed("check_date", "day")
        )
        .groupBy("line_id", "day")
        .agg(*sums(*metric_cols))
        .filter(present("units_produced"))
    )
    line_window = Window.partitionBy("line_id").orderBy(F.unix_date("day"))
    baseline_window = line_window.rangeBetween(-BASELINE_DAYS, -1)
    baseline_rate = safe_divide(
        F.sum("units_defective").over(baseline_window),
        F.sum("units_produced").over(baseline_window),
    )
    baseline_rate = F.when(
        F.count("*").over(baseline_window) >= MIN_BASELINE_DAYS, baseline_rate
    )
    defects = F.col("units_defective")
    expected = F.col("expected")
    is_significant = defects - expected > 3 * F.sqrt(expected + 1)
    is_same_spike = F.datediff("day", F.lag("day").over(line_window)) <= MAX_GAP_DAYS
    return (
        daily_totals.withColumn("expected", baseline_rate * F.col("units_produced"))
        .filter((defects >= SPIKE_FACTOR * expected) & is_significant)
        .withColumn("opens", F.when(is_same_spike, None).otherwise(F.col("day")))
        .withColumn("rise_start", F.max("opens").over(line_window))
        .groupBy(*_SPIKE_KEYS)
        .agg(
            F.max("day").alias("rise_end"),
            (F.sum(defects) / F.sum("units_produced")).alias("defect_rate"),
            (F.sum(expected) / F.sum("units_produced")).alias("baseline_rate"),
            safe_divide(F.sum("defects_found"), F.sum("sample_size")).alias(
                "inspected_rate"
            ),
        )
    )


def _explode_candidate_causes(**cause_cols: str) -> Column:
    """Explode each row into one (cause_type, cause) row per entry in ``cause_cols``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(cause_type).alias("cause_type"),
                    F.col(col_name).cast("string").alias("cause"),
                )
                for cause_type, col_name in cause_cols.items()
            )
        )
    )


def _equipment_evidence(plant: Plant, spike_days: DataFrame) -> DataFrame:
    readings = (
        timed(plant.clean("sensor_readings"))
        .groupBy("machine_id", "sensor_id", utc_day("reading_time").alias("day"))
        .agg(F.count("*").alias("signals"), F.count_if("is_anomaly").alias("observed"))
    )
    alerts = plant.clean("alerts").selectExpr(
        "machine_id", "to_date(triggered_at) AS day", "1 AS signals", "1 AS observed"
    )
    repairs = plant.clean("maintenance_logs").filter(is_breakdown_repair())
    repairs = repairs.selectExpr(
        "machine_id", "performed_date AS day", "true AS broke_down"
    )
    lines = get_machine_lines(plant.raw("machines"))
    events = lookup(
        union_by_name(readings, alerts, repairs), lines, "machine_id", how="inner"
    )
    totals = (
        lookup(events, spike_days, "line_id", "day")
        .select(
            "*", _explode_candidate_causes(machine="machine_id", sensor="sensor_id")
        )
        .filter(present("cause"))
        .groupBy(*_SPIKE_KEYS, *_CAUSE_KEYS)
        .agg(
            or_zero(F.sum("signals")).alias("signals"),
            or_zero(F.sum("observed")).alias("observed"),
            F.max("broke_down").alias("broke_down"),
        )
    )

    def sum_outside_spikes(col_name: str) -> Column:
        baseline_value = F.when(F.isnull("rise_start"), F.col(col_name))
        return F.sum(baseline_value).over(Window.partitionBy("line_id", *_CAUSE_KEYS))

    baseline_rate = or_zero(
        safe_divide(sum_outside_spikes("observed"), sum_outside_spikes("signals"))
    )
    return totals.withColumn("expected", baseline_rate * F.col("signals")).filter(
        present("rise_start")
    )


def _work_evidence(plant: Plant, output: DataFrame, spikes: DataFrame) -> DataFrame:
    products = get_order_products(plant.raw("production_orders"))
    days = F.explode(
        F.sequence(F.date_sub("rise_start", BASELINE_DAYS), "rise_end")
    ).alias("day")
    daily_output = (
        lookup(output, products, "order_id")
        .select(
            "*", _explode_candidate_causes(product="product_code", shift="shift_id")
        )
        .groupBy("line_id", "day", *_CAUSE_KEYS)
        .agg(*sums("units_produced", "units_defective"))
    )
    in_spike = F.col("day") >= F.col("rise_start")
    totals = (
        lookup(
            daily_output,
            spikes.select(*_SPIKE_KEYS, "baseline_rate", days),
            "line_id",
            "day",
            how="inner",
        )
        .groupBy(*_SPIKE_KEYS, "baseline_rate", *_CAUSE_KEYS)
        .agg(
            F.sum(F.when(in_spike, F.col("units_produced"))).alias("units"),
            F.sum(F.when(in_spike, F.col("units_defective"))).alias("observed"),
            or_zero(F.sum(F.when(~in_spike, F.col("units_produced")))).alias(
                "units_before"
            ),
        )
    )
    line_totals = totals.groupBy(*_SPIKE_KEYS, "cause_type").agg(
        *(
            F.sum(name).alias(f"all_{name}")
            for name in ("units", "observed", "units_before")
        )
    )
    baseline_share = safe_divide("units_before", "all_units_before")
    spike_share = safe_divide("units", "all_units")
    share_ratio = F.least(baseline_share / spike_share, F.lit(1.0))
    blended_rate = share_ratio * safe_divide("observed", "units") + (
        1 - share_ratio
    ) * F.col("baseline_rate")
    peer_rate = safe_divide(
        F.col("all_observed") - F.col("observed"), F.col("all_units") - F.col("units")
    )
    candidates = lookup(
        totals.filter(present("cause", "units")),
        line_totals,
        *_SPIKE_KEYS,
        "cause_type",
    )
    return candidates.withColumn(
        "expected", F.least(peer_rate, blended_rate) * F.col("units")
    )


def defect_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate machines, sensors, products and shifts for each defect spike on a line.

    ``score`` ranges from 0 to 1, and only candidates above 0 are returned. ``cause_rank`` starts
    at 1 for each spike. A spike with no candidates has a single row with a null cause.
    """
    plant = open_plant(spark, data_dir)
    output = (
        plant.clean("production_output")
        .filter(present("line_id") & CALENDAR.covers("production_date"))
        .filter((F.col("units_produced") > 0) & (F.col("units_defective") >= 0))
        .withColumnRenamed("production_date", "day")
    )
    spikes = materialize(
        detect_defect_spikes(output, plant.clean("quality_checks")), "rises"
    )
    spike_days = spikes.select(
        *_SPIKE_KEYS, F.explode(F.sequence("rise_start", "rise_end")).alias("day")
    )
    evidence = union_by_name(
        _equipment_evidence(plant, spike_days), _work_evidence(plant, output, spikes)
    )

    excess_events = F.expr("greatest(observed - expected - sqrt(expected), 0)")
    uncertainty = 1 - excess_events / (F.col("observed") + PRIOR_EVENTS)
    score = 1 - uncertainty * F.when(
        F.col("broke_down"), 1 - BREAKDOWN_WEIGHT
    ).otherwise(1.0)
    rank = F.row_number().over(
        Window.partitionBy(*_SPIKE_KEYS).orderBy(F.desc("score"), *_CAUSE_KEYS)
    )
    scored = evidence.select(
        *_SPIKE_KEYS, *_CAUSE_KEYS, "observed", "expected", score.alias("score")
    )
    ranked_causes = scored.filter(F.col("score") > 0).withColumn("cause_rank", rank)
    return spikes.join(ranked_causes, list(_SPIKE_KEYS), "left")
