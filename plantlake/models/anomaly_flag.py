"""Train a classifier on the source system's anomaly flag to score unlabelled readings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import clamp, or_zero, present
from plantlake.functions.times import CALENDAR, Period
from plantlake.models.logistic import predict_probability, fit_logistic
from plantlake.models.sensor_profiles import sensor_profiles, z_score
from plantlake.operators.joins import lookup
from plantlake.operators.readings import breach_direction, is_valid_measurement, timed
from plantlake.plant import open_plant
from plantlake.session import materialize, write_and_reload, new_scratch_path

# Knots of the linear spline over the absolute z-score.
_KNOTS = (0, 2, 3, 4)
_MAX_DISTANCE = 6


def _binned_features() -> dict[str, Column]:
    """Bin reading features into at most a few thousand combinations, regardless of data size."""
    quality_score = F.col("quality_score")
    return {
        "distance": F.floor(clamp(F.abs(z_score()), 0, _MAX_DISTANCE) * 4) / 4,
        "breach": is_valid_measurement() & breach_direction().isNotNull(),
        "doubt": F.when(
            quality_score.between(0, 100), F.floor((100 - quality_score) / 5)
        ),
    }


def _features() -> dict[str, Column]:
    abs_z_score = or_zero("distance")
    return {
        **{
            f"beyond_{knot}": F.greatest(abs_z_score - knot, F.lit(0))
            for knot in _KNOTS
        },
        "no_distance": F.isnull("distance"),
        "breach": F.col("breach"),
        "doubt": or_zero("doubt"),
        "no_quality": F.isnull("doubt"),
    }


@dataclass(frozen=True)
class AnomalyModel:
    """Sensor profiles and one logistic regression on z-score, limit breaches and signal quality."""

    profiles: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def train(
        cls, readings: DataFrame, sensors: DataFrame, model_dir: str
    ) -> AnomalyModel:
        """Train on the labelled readings and save the model to a new directory.

        Readings are materialized once, and the regression is fitted on counts of binned features.
        """
        projected = readings.select("sensor_id", "value", "quality_score", "is_anomaly")
        labelled = materialize(projected.filter(present("is_anomaly")), "labelled")
        profiles = write_and_reload(
            sensor_profiles(labelled, sensors), f"{model_dir}/profiles"
        )
        binned_features = _binned_features()
        counts = lookup(labelled, profiles, "sensor_id").withColumns(binned_features)
        counts = counts.groupBy(*binned_features, "is_anomaly").count()
        regression = fit_logistic(
            counts, _features(), "is_anomaly", F.col("count"), ridge=1e-4
        )
        regression.save(f"{model_dir}/regression")
        return cls(profiles, regression)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> AnomalyModel:
        regression = LogisticRegressionModel.load(f"{model_dir}/regression")
        return cls(spark.read.parquet(f"{model_dir}/profiles"), regression)

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the source system would flag the reading."""
        features_df = lookup(readings, self.profiles, "sensor_id").withColumns(
            _binned_features()
        )
        score = predict_probability(self.regression, _features())
        return features_df.select(*readings.columns, score.alias("score"))


def learn_anomaly_flag(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_from: date = date(2025, 3, 1),
) -> DataFrame:
    """Train on the readings before ``score_from``, save the model and score all later readings."""
    plant = open_plant(spark, data_dir)
    readings = plant.clean("sensor_readings").filter(present("sensor_id", "value"))
    train_df = timed(
        readings, Period(CALENDAR.first_day, score_from - timedelta(days=1))
    )
    model_dir = model_dir or new_scratch_path(spark, "anomaly-model")
    model = AnomalyModel.train(train_df, plant.raw("sensors"), model_dir)
    scored = model.score(timed(readings, Period(score_from, CALENDAR.last_day)))
    return scored.select(
        "reading_id", "sensor_id", "reading_time", "value", "is_anomaly", "score"
    )
