"""Predict alert resolution time from features available at trigger time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.functions.measures import or_zero, normalize_text, weighted_mean
from plantlake.functions.times import CALENDAR, elapsed
from plantlake.operators.joins import lookup
from plantlake.plant import open_plant
from plantlake.session import materialize

# Effects are fitted in order, each on the residuals of the previous ones.
_EFFECTS = (("urgency",), ("kind",), ("part_of_day",), ("urgency", "kind"))

# Pseudo-count of zero-residual alerts, which shrinks effects with few observations towards zero.
_PRIOR_ALERTS = 10


def resolution_minutes() -> Column:
    """Return minutes from trigger to resolution, or null for open alerts and negative durations."""
    minutes = elapsed("triggered_at", "resolved_at", timedelta(minutes=1))
    return F.when(minutes >= 0, minutes)


def _categorical_features() -> dict[str, Column]:
    """Build features with case and whitespace normalized. Missing text is its own category."""
    return {
        "urgency": F.coalesce(normalize_text("severity"), F.lit("")),
        "kind": F.coalesce(normalize_text("alert_type"), F.lit("")),
        "part_of_day": F.floor(F.hour("triggered_at") / 3),
    }


def _add_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    joined = lookup(df, effects, *effects.drop("effect").columns)
    return joined.withColumn("estimate", F.col("estimate") + or_zero("effect")).drop(
        "effect"
    )


@dataclass(frozen=True)
class ResolutionModel:
    """Additive model of log(1 + minutes): an intercept plus severity, type and time-of-day effects.

    Effects are stored as DataFrames to support any number of types. Unseen types have zero effect.
    """

    base: float
    effects: tuple[DataFrame, ...]

    @classmethod
    def train(cls, resolved_alerts: DataFrame) -> ResolutionModel:
        features = _categorical_features()
        minutes = resolution_minutes()
        group_stats = (
            resolved_alerts.filter(minutes.isNotNull())
            .withColumns(features)
            .groupBy(*features)
            .agg(
                F.count("*").alias("alerts"), F.avg(F.log1p(minutes)).alias("observed")
            )
        )
        group_stats = materialize(group_stats, "alert-cells")
        intercept = (
            group_stats.agg(weighted_mean("observed", "alerts")).first()[0] or 0.0
        )
        group_stats = group_stats.withColumn("estimate", F.lit(intercept))
        effects = []
        residual_sum = F.sum((F.col("observed") - F.col("estimate")) * F.col("alerts"))
        effect = (residual_sum / (F.sum("alerts") + _PRIOR_ALERTS)).alias("effect")
        for keys in _EFFECTS:
            effects.append(
                materialize(group_stats.groupBy(*keys).agg(effect), "alert-effects")
            )
            group_stats = _add_effect(group_stats, effects[-1])
        return cls(intercept, tuple(effects))

    def predict(self, alerts: DataFrame) -> DataFrame:
        """Add ``predicted_min``, using only the alert type, severity and trigger time."""
        estimates = alerts.withColumns(
            {**_categorical_features(), "estimate": F.lit(self.base)}
        )
        for effects in self.effects:
            estimates = _add_effect(estimates, effects)
        minutes = F.greatest(F.expm1("estimate"), F.lit(0.0))
        return estimates.select(*alerts.columns, minutes.alias("predicted_min"))


def predict_alert_resolution(
    spark: SparkSession, data_dir: str, predict_from: date = date(2025, 3, 1)
) -> DataFrame:
    """Train on alerts resolved before ``predict_from`` and score those triggered on or after it."""
    alerts = open_plant(spark, data_dir).clean("alerts")
    triggered_at = F.col("triggered_at")
    resolved_at = F.col("resolved_at")
    model = ResolutionModel.train(
        alerts.filter(
            (triggered_at >= CALENDAR.first_day) & (resolved_at < predict_from)
        )
    )
    actual_minutes = resolution_minutes().alias("actual_min")
    predictions = model.predict(alerts.filter(triggered_at >= predict_from))
    return predictions.select(
        "alert_id", "alert_type", "severity", actual_minutes, "predicted_min"
    )
