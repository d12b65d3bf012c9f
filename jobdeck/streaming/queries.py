"""Entry points that run each streaming job until all available input in ``data_dir`` is processed.

Each job stores its checkpoint and tables under ``output_dir``, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.sources.scratch import scratch_folder
from jobdeck.streaming.alerts import ErrorBursts, FailureAlerts, OverdueRuns
from jobdeck.streaming.runs import CallbackArchive, RunStatus, RunVerdicts


def run_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's application id and terminal state, updated from the callback stream."""
    return RunStatus(spark, output_dir or scratch_folder(spark, "run-status")).catch_up(
        data_dir
    )


def run_outcome_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outcome of each ended run, updated from the callback and report streams."""
    return RunVerdicts(
        spark, output_dir or scratch_folder(spark, "run-verdicts")
    ).catch_up(data_dir)


def event_archive_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the callback stream into a day-partitioned archive and return its contents."""
    return CallbackArchive(
        spark, output_dir or scratch_folder(spark, "callbacks")
    ).catch_up(data_dir)


def failure_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cluster's failure rate over a one-hour sliding window, with an alert flag for spikes."""
    return FailureAlerts(
        spark, output_dir or scratch_folder(spark, "failure-alerts"), data_dir
    ).catch_up(data_dir)


def overdue_runs_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for runs that did not end within an hour."""
    return OverdueRuns(
        spark, output_dir or scratch_folder(spark, "overdue-runs")
    ).catch_up(data_dir)


def log_error_bursts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return bursts of warnings and errors, updated from the log stream."""
    return ErrorBursts(
        spark, output_dir or scratch_folder(spark, "error-bursts")
    ).catch_up(data_dir)
