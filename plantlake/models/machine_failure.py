"""Predictive maintenance: each machine's daily risk of breaking down within a week."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.functions.measures import clamp, or_zero, present, sums
from plantlake.functions.times import CALENDAR, Period, utc_day
from plantlake.models.logistic import predict_probability, fit_logistic
from plantlake.models.sensor_profiles import sensor_profiles, z_score
from plantlake.operators.breakdowns import days_before_breakdowns, is_breakdown_repair
from plantlake.operators.joins import lookup, union_by_name
from plantlake.operators.readings import timed
from plantlake.plant import Plant, open_plant
from plantlake.session import materialize, spread, write_and_reload, new_scratch_path

HORIZON_DAYS = 7

# Lookback windows, in days, for the rolling wear features.
_WINDOW_DAYS = (1, 3, 7)
_FEATURES = (
    *(
        f"{signal}_{window_days}d"
        for signal in ("drift", "anomalies", "alerts")
        for window_days in _WINDOW_DAYS
    ),
    "failure_rate",
    "time_since_repair",
)

# Pseudo-count of normal readings that shrinks small-sample means towards the baseline.
_PRIOR_READINGS = 5


def event_signals(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one signal row, with machine_id and day, per alert and per breakdown repair."""
    signals = union_by_name(
        alerts.selectExpr("machine_id", "to_date(triggered_at) AS day", "1 AS alerts"),
        logs.filter(is_breakdown_repair()).selectExpr(
            "machine_id", "performed_date AS day", "1 AS repairs"
        ),
    )
    return signals.withColumns(
        dict.fromkeys(("readings", "anomalies", "drift"), F.lit(0))
    )


def select_readings_until(plant: Plant, last_day: date) -> DataFrame:
    """Select the model's input columns from the sensor readings up to ``last_day``."""
    readings = timed(
        plant.clean("sensor_readings"), Period(CALENDAR.first_day, last_day)
    )
    day = utc_day("reading_time").alias("day")
    return readings.select("machine_id", "sensor_id", day, "value", "is_anomaly")


def build_signals(plant: Plant, readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union the sensor reading signals with the alert and repair signals."""
    reading_signals = lookup(readings, profiles, "sensor_id").select(
        "machine_id",
        "day",
        F.lit(1).alias("readings"),
        F.col("is_anomaly").cast("int").alias("anomalies"),
        clamp(z_score(), -4, 4).alias("drift"),
    )
    return union_by_name(
        reading_signals,
        event_signals(plant.clean("alerts"), plant.clean("maintenance_logs")),
    )


def machine_days(signals: DataFrame, machines: DataFrame, period: Period) -> DataFrame:
    """Return zero-filled daily totals per machine, from its first signal to the end of ``period``."""
    metric_cols = ("readings", "anomalies", "drift", "alerts", "repairs")
    is_valid = present("machine_id") & Period(
        CALENDAR.first_day, period.last_day
    ).covers("day")
    events = (
        signals.filter(is_valid).groupBy("machine_id", "day").agg(*sums(*metric_cols))
    )
    events = materialize(events, "machine-days")

    machines = machines.filter(present("machine_id")).select("machine_id").distinct()
    first_events = events.groupBy("machine_id").agg(F.min("day").alias("first_event"))
    date_range = F.sequence(
        F.least("first_event", F.lit(period.first_day)), F.lit(period.last_day)
    )
    date_spine = spread(machines.join(first_events, "machine_id", "left"))
    date_spine = date_spine.select("machine_id", F.explode(date_range).alias("day"))
    return date_spine.join(events, ["machine_id", "day"], "left").fillna(0, metric_cols)


def wear_features(daily_signals: DataFrame) -> DataFrame:
    """Compute point-in-time features per machine and day, using only that day and earlier ones.

    Recent signals are compared with the machine's own historical baseline. Rolling windows reset
    at each repair, because the signals preceding one breakdown do not predict the next.
    """
    history_window = Window.partitionBy("machine_id").orderBy("day")
    is_repair_day = F.col("repairs") > 0
    with_baselines = daily_signals.withColumns(
        {
            "failures": F.count_if(is_repair_day).over(history_window),
            "age": F.count("*").over(history_window),
            "usual_share": F.sum("anomalies").over(history_window)
            / (F.sum("readings").over(history_window) + 1),
            "usual_alerts": F.avg("alerts").over(history_window),
        }
    )
    since_repair_window = Window.partitionBy("machine_id", "failures").orderBy("day")

    def rolling_sum(col_name: str, window_days: int) -> Column:
        frame = since_repair_window.rowsBetween(1 - window_days, Window.currentRow)
        return or_zero(F.sum(F.when(~is_repair_day, F.col(col_name))).over(frame))

    features = {
        "failure_rate": F.log((F.col("failures") + 1) / (F.col("age") + 30)),
        "time_since_repair": F.log(
            F.least(F.row_number().over(since_repair_window), F.lit(30))
        ),
    }
    for window_days in _WINDOW_DAYS:
        reading_count = rolling_sum("readings", window_days)
        excess_anomalies = rolling_sum(
            "anomalies", window_days
        ) - reading_count * F.col("usual_share")
        features[f"drift_{window_days}d"] = rolling_sum("drift", window_days) / (
            reading_count + _PRIOR_READINGS
        )
        features[f"anomalies_{window_days}d"] = excess_anomalies / (
            reading_count + _PRIOR_READINGS
        )
        features[f"alerts_{window_days}d"] = F.log(
            (rolling_sum("alerts", window_days) + 1)
            / (rolling_sum("usual_alerts", window_days) + 1)
        )
    return with_baselines.withColumns(features).select("machine_id", "day", *_FEATURES)


def _feature_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in _FEATURES}


def _with_risk(
    features: DataFrame, regression: LogisticRegressionModel, period: Period
) -> DataFrame:
    scored = features.filter(period.covers("day")).withColumn(
        "risk", predict_probability(regression, _feature_columns())
    )
    return scored.drop(*_FEATURES).withColumnRenamed("day", "score_date")


def train_and_score(
    signals: DataFrame, machines: DataFrame, logs: DataFrame, period: Period
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Train on the days before ``period`` and score the days within it. Return the model and the
    predicted ``risk``, with a ``failed`` label for whether a breakdown followed.

    To avoid label leakage, training uses only days whose label horizon ends before the period.
    """
    labelled = (
        wear_features(machine_days(signals, machines, period))
        .join(days_before_breakdowns(logs, HORIZON_DAYS), ["machine_id", "day"], "left")
        .withColumn("failed", present("lead_days"))
    )
    labelled = materialize(labelled.drop("lead_days"), "wear")
    training_set = labelled.filter(F.date_add("day", HORIZON_DAYS) < period.first_day)
    regression = fit_logistic(
        training_set, _feature_columns(), "failed", F.lit(1), ridge=0.01
    )
    return regression, _with_risk(labelled, regression, period)


@dataclass(frozen=True)
class FailureModel:
    """A saved model: sensor profiles and a logistic regression on wear and failure history."""

    profiles: DataFrame
    regression: LogisticRegressionModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FailureModel:
        regression = LogisticRegressionModel.load(f"{model_dir}/regression")
        return cls(spark.read.parquet(f"{model_dir}/profiles"), regression)

    def score(self, plant: Plant, period: Period) -> DataFrame:
        """Predict the ``risk`` for every machine_id and score_date in ``period``."""
        signals = build_signals(
            plant, select_readings_until(plant, period.last_day), self.profiles
        )
        features = wear_features(machine_days(signals, plant.raw("machines"), period))
        return _with_risk(features, self.regression, period)


def predict_machine_failure(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    period: Period = Period(date(2025, 3, 1), date(2025, 3, 24)),
) -> DataFrame:
    """Train on data from before ``period``, save the model and score each day of the period."""
    plant = open_plant(spark, data_dir)
    model_dir = model_dir or new_scratch_path(spark, "failure-model")
    readings = materialize(select_readings_until(plant, period.last_day), "readings")
    training_readings = readings.filter(F.col("day") < period.first_day)
    profiles = sensor_profiles(training_readings, plant.raw("sensors"))
    profiles = write_and_reload(profiles, f"{model_dir}/profiles")
    signals = build_signals(plant, readings, profiles)
    logs = plant.raw("maintenance_logs")
    regression, scored = train_and_score(signals, plant.raw("machines"), logs, period)
    regression.save(f"{model_dir}/regression")
    return scored
