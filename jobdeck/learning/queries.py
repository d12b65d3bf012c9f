"""Entry points that train and apply the models on a directory of tables.

Trained models are saved under ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.history.queries import decided_runs
from jobdeck.learning import cluster_load, diagnostics, log_anomalies, run_forecasts
from jobdeck.sources.scratch import scratch_folder
from jobdeck.sources.tables import read_table, read_tables


def failure_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the failure probability of each run in the last two weeks, as of its start time."""
    model_dir = f"{output_dir or scratch_folder(spark, 'failure-model')}/model"
    run_props = read_table(spark, data_dir, "run_props")
    return run_forecasts.predict_failures(
        decided_runs(spark, data_dir), run_props, model_dir
    )


def duration_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the duration of each run in the last two weeks, as of its start time."""
    model_dir = f"{output_dir or scratch_folder(spark, 'duration-model')}/model"
    return run_forecasts.predict_durations(
        *read_tables(spark, data_dir, "runs", "run_props"), model_dir
    )


def failure_cause_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cause of each application failure."""
    tables = read_tables(spark, data_dir, "app_reports_raw", "failure_labels")
    return diagnostics.classify_causes(
        *tables, output_dir or scratch_folder(spark, "cause-model")
    )


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed applications into groups that can be triaged together."""
    return diagnostics.cluster_failures(read_table(spark, data_dir, "app_reports_raw"))


def cluster_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly submissions per cluster for the last seven complete days."""
    return cluster_load.forecast_last_week(read_table(spark, data_dir, "cluster_apps"))


def log_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's log for anomalies against its job's baseline."""
    return log_anomalies.log_anomaly_scores(
        *read_tables(spark, data_dir, "job_logs", "runs")
    )
