"""Tests that models beat baselines on held-out days, avoid data leakage and handle edge cases."""

from __future__ import annotations

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest

from plantlake.catalogue import jobs
from plantlake.functions.times import Period
from plantlake.models.alert_resolution import predict_alert_resolution
from plantlake.models.anomaly_flag import AnomalyModel, learn_anomaly_flag
from plantlake.models.line_forecast import forecast_line_output
from plantlake.models.machine_failure import FailureModel, predict_machine_failure
from plantlake.models.machine_groups import HEALTH_METRICS, machine_behaviour_clusters
from plantlake.operators.readings import timed
from plantlake.plant import open_plant
from tests.comparing import query_duckdb, assert_matches_reference_sql, connect_duckdb
from tests.deliveries import write_delivery, make_reading

MODEL_JOBS = {name: job for name, job in jobs().items() if ".models." in job.__module__}

# Each model's prediction column and its maximum allowed value.
PREDICTION_SPECS = {
    "forecast_line_output": ("forecast_units", 1e9),
    "learn_anomaly_flag": ("score", 1),
    "machine_behaviour_clusters": ("cluster_id", 3),
    "predict_alert_resolution": ("predicted_min", 1e9),
    "predict_machine_failure": ("risk", 1),
}


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def altered(data_dir: str, parent_dir, **queries: str) -> str:
    """Copy a delivery, replace the given tables with query results and return the copy's path."""
    copy_dir = shutil.copytree(
        data_dir, parent_dir / "altered", copy_function=shutil.copyfile
    )
    copy_dir.chmod(0o755)
    for table, query in queries.items():
        connect_duckdb(data_dir).execute(
            f"COPY ({query}) TO '{copy_dir}/{table}.parquet'"
        )
    return str(copy_dir)


def assert_same_predictions(
    left: pd.DataFrame, right: pd.DataFrame, *columns: str
) -> None:
    """Assert that predictions match after sorting by `columns`, the last being the prediction."""
    left, right = (pdf.sort_values(list(columns))[columns[-1]] for pdf in (left, right))
    assert len(left) > 0
    np.testing.assert_allclose(left, right, rtol=1e-6)


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert MODEL_JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", PREDICTION_SPECS)
def test_predictions_are_in_range_for_edge_cases(spark, awkward_dir, name):
    column, max_value = PREDICTION_SPECS[name]
    predictions = MODEL_JOBS[name](spark, awkward_dir).toPandas()[column]
    assert len(predictions) > 0 and predictions.between(0, max_value).all()


def test_anomaly_model_predicts_held_out_flags_without_leakage(
    spark, learning_dir, tmp_path
):
    scored_pdf = learn_anomaly_flag(
        spark, learning_dir, str(tmp_path / "model")
    ).toPandas()
    labelled_pdf = scored_pdf.dropna(subset="is_anomaly")
    assert (
        compute_roc_auc(labelled_pdf.is_anomaly.astype(bool), labelled_pdf.score)
        >= 0.85
    )

    flipped_sql = """SELECT * REPLACE (if(timestamp >= '2025-03-01', NOT is_anomaly, is_anomaly)
        AS is_anomaly) FROM sensor_readings"""
    leakage_check_df = learn_anomaly_flag(
        spark, altered(learning_dir, tmp_path, sensor_readings=flipped_sql)
    )
    assert_same_predictions(
        scored_pdf, leakage_check_df.toPandas(), "reading_id", "score"
    )

    readings_df = open_plant(spark, learning_dir).clean("sensor_readings")
    holdout_df = timed(readings_df, Period(date(2025, 3, 1), date(2030, 12, 31)))
    loaded_model = AnomalyModel.load(spark, str(tmp_path / "model"))
    rescored_df = loaded_model.score(holdout_df.dropna(subset=["sensor_id", "value"]))
    assert_same_predictions(scored_pdf, rescored_df.toPandas(), "reading_id", "score")


def test_failure_model_predicts_held_out_failures_without_leakage(
    spark, learning_dir, tmp_path
):
    risks_pdf = predict_machine_failure(
        spark, learning_dir, str(tmp_path / "model")
    ).toPandas()
    labels = query_duckdb(
        learning_dir,
        """SELECT DISTINCT machine_id, day::DATE, EXISTS (
            SELECT 1 FROM clean_maintenance_logs l
            WHERE l.machine_id = m.machine_id AND maintenance_type = 'corrective'
                AND performed_date - day::DATE BETWEEN 1 AND 7)
        FROM dim_machine m, range(DATE '2025-03-01', DATE '2025-03-25', INTERVAL 1 DAY) d (day)""",
    )
    assert sorted(
        zip(risks_pdf.machine_id, risks_pdf.score_date, risks_pdf.failed)
    ) == sorted(labels)
    assert compute_roc_auc(risks_pdf.failed, risks_pdf.risk) >= 0.65

    truncated_dir = altered(
        learning_dir,
        tmp_path,
        sensor_readings="FROM sensor_readings WHERE timestamp < '2025-03-04'",
        alerts="FROM alerts WHERE triggered_at < '2025-03-04'",
        maintenance_logs="FROM maintenance_logs WHERE performed_date < '2025-03-04'",
    )
    period = Period.starting(date(2025, 3, 1), 3)
    columns = ("machine_id", "score_date", "risk")
    expected_pdf = risks_pdf[risks_pdf.score_date <= period.last_day]
    leakage_check_df = predict_machine_failure(spark, truncated_dir, period=period)
    assert_same_predictions(expected_pdf, leakage_check_df.toPandas(), *columns)
    loaded_model = FailureModel.load(spark, str(tmp_path / "model"))
    rescored_df = loaded_model.score(open_plant(spark, learning_dir), period)
    assert_same_predictions(expected_pdf, rescored_df.toPandas(), *columns)


def test_resolution_model_beats_median_baseline_without_leakage(
    spark, learning_dir, tmp_path
):
    predictions_pdf = predict_alert_resolution(spark, learning_dir).toPandas()
    [(median,)] = query_duckdb(
        learning_dir,
        """SELECT median(epoch(resolved_at - triggered_at) / 60) FROM clean_alerts
        WHERE triggered_at BETWEEN '2020-01-01' AND resolved_at AND resolved_at < '2025-03-01'""",
    )

    def mean_abs_log_error(minutes) -> float:
        return (np.log1p(minutes) - np.log1p(predictions_pdf.actual_min)).abs().mean()

    assert mean_abs_log_error(
        predictions_pdf.predicted_min
    ) <= 0.75 * mean_abs_log_error(median)

    delayed_sql = """SELECT * REPLACE (if(triggered_at >= '2025-03-01',
        resolved_at + INTERVAL 9 DAY, resolved_at) AS resolved_at) FROM alerts"""
    leakage_check_df = predict_alert_resolution(
        spark, altered(learning_dir, tmp_path, alerts=delayed_sql)
    )
    assert_same_predictions(
        predictions_pdf, leakage_check_df.toPandas(), "alert_id", "predicted_min"
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, learning_dir, tmp_path
):
    forecast_pdf = forecast_line_output(spark, learning_dir).toPandas()
    actuals_sql = """SELECT (line_id, production_date), coalesce(sum(units_produced), 0)
        FROM clean_production_output GROUP BY 1"""
    actuals = dict(query_duckdb(learning_dir, actuals_sql))
    last_week = {
        day.weekday(): day for day in Period.starting(date(2025, 3, 11), 7).days
    }
    line_days = list(zip(forecast_pdf.line_id, forecast_pdf.forecast_date))
    assert list(forecast_pdf.actual_units) == [
        actuals.get(line_day, 0) for line_day in line_days
    ]
    baseline = [
        actuals.get((line_id, last_week[day.weekday()]), 0)
        for line_id, day in line_days
    ]

    def rmse(predictions) -> float:
        return np.sqrt(((forecast_pdf.actual_units - predictions) ** 2).mean())

    assert rmse(forecast_pdf.forecast_units) <= 0.9 * rmse(baseline)

    history_sql = "FROM production_output WHERE production_date < '2025-03-18'"
    leakage_check_df = forecast_line_output(
        spark, altered(learning_dir, tmp_path, production_output=history_sql)
    )
    assert_same_predictions(
        forecast_pdf,
        leakage_check_df.toPandas(),
        "line_id",
        "forecast_date",
        "forecast_units",
    )


def test_machine_health_metrics_match_reference_sql(spark, awkward_dir):
    metrics_df = machine_behaviour_clusters(spark, awkward_dir).drop("cluster_id")
    assert assert_matches_reference_sql(metrics_df, "machine_health", awkward_dir) > 0


def test_machine_clusters_are_compact_and_deterministic(spark, at_scale, learning_dir):
    machines_pdf = machine_behaviour_clusters(spark, learning_dir).toPandas()
    features = machines_pdf[list(HEALTH_METRICS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(machines_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(machines_pdf)), machines_pdf.cluster_id
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.7 * (scaled**2).to_numpy().sum()

    rerun_pdf = machine_behaviour_clusters(at_scale, learning_dir).toPandas()
    assert_same_predictions(machines_pdf, rerun_pdf, "machine_id", "cluster_id")


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_rare_machine_profiles_get_their_own_clusters(spark, tmp_path, kinds):
    machine_alerts = [
        (machine_id, n) for machine_id in range(kinds) for n in range(machine_id)
    ]
    data_dir = write_delivery(
        tmp_path,
        machines=[dict(machine_id=i) for i in range(200)],
        sensor_readings=[make_reading(i, "n/a", machine_id=i) for i in range(200)],
        alerts=[
            dict(alert_id=n, machine_id=machine_id) for machine_id, n in machine_alerts
        ],
    )
    assert (
        machine_behaviour_clusters(spark, data_dir).toPandas().cluster_id.nunique()
        == kinds
    )
