"""Cluster machines by health metrics so that maintenance can be planned per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, present
from plantlake.operators.breakdowns import is_breakdown_repair
from plantlake.operators.joins import union_by_name
from plantlake.operators.readings import flagged
from plantlake.plant import Plant, open_plant
from plantlake.session import materialize

HEALTH_METRICS = ("anomaly_share", "alert_count", "repairs", "downtime_hours")

MACHINES_PER_TASK = 500_000

# Maximum fraction of unexplained variance to accept a fit; above it, other seeds are tried.
ACCEPTABLE_FIT_THRESHOLD = 0.6
SEEDS = range(6)


def machine_health(plant: Plant) -> DataFrame:
    """Compute health metrics for each machine that is in the machines table and has readings."""
    events = union_by_name(
        plant.clean("sensor_readings").select(
            "machine_id", flagged().cast("int").alias("flag")
        ),
        plant.clean("alerts").select("machine_id", "alert_id"),
        plant.clean("maintenance_logs").select(
            "machine_id", is_breakdown_repair().alias("repair"), "downtime_hours"
        ),
        plant.raw("machines").select("machine_id", F.lit(True).alias("known")),
    )
    metrics = events.groupBy("machine_id").agg(
        F.avg("flag").alias("anomaly_share"),
        F.count("alert_id").alias("alert_count"),
        F.count_if("repair").alias("repairs"),
        or_zero(F.sum("downtime_hours")).alias("downtime_hours"),
        F.max("known").alias("known"),
    )
    return metrics.filter(present("machine_id", "anomaly_share", "known")).drop("known")


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    """Return the fitted model with the fewest empty clusters, breaking ties by training cost."""
    candidates = []
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            maxIter=50,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(features)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        candidates.append((num_empty, cost, seed, model))
        if cost < 1e-12 or (
            num_empty == 0 and cost <= ACCEPTABLE_FIT_THRESHOLD * total_variance
        ):
            break
    return min(candidates)[-1]


def cluster_machines(metrics: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the standardized health metrics.

    K-means initialization depends on row order. For deterministic results, rows are partitioned
    and sorted by machine_id, and scaled metrics are rounded to remove floating-point noise.
    """
    metrics = materialize(metrics, "machine-health")
    stats = (F.struct(F.avg(name), F.stddev_pop(name)) for name in HEALTH_METRICS)
    num_machines, *stats = metrics.agg(F.count("*"), *stats).first()
    scaled_cols = [
        F.round((F.col(name) - mean) / stddev, 9)
        for name, (mean, stddev) in zip(HEALTH_METRICS, stats)
        if num_machines and stddev > 1e-12
    ]
    if not scaled_cols:
        return metrics.withColumn("cluster_id", F.lit(0))
    features = metrics.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    partitioned = features.repartition(
        num_machines // MACHINES_PER_TASK + 1, "machine_id"
    )
    model = _fit_best_kmeans(
        partitioned.sortWithinPartitions("machine_id"),
        num_clusters,
        num_machines * len(scaled_cols),
    )
    return model.transform(features).drop("features")


def machine_behaviour_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster machines by anomalies, alerts, repairs and downtime."""
    return cluster_machines(machine_health(open_plant(spark, data_dir)), num_clusters)
