"""Entry points for the run-history reports, which read their input tables from ``data_dir``.

Jobs that write tables put them under ``output_dir``, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.history import (
    flows,
    launcher,
    logs,
    outcomes,
    reliability,
    reports,
    resources,
    timing,
)
from jobdeck.sources.scratch import scratch_folder
from jobdeck.sources.tables import read_table, read_tables, replace_table

SPARK_OUTCOME_TABLES = ("launcher_events", "app_reports_raw")


def decided_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with a ``failed`` column, which is null if the outcome is unknown."""
    return outcomes.with_verdict(
        *read_tables(spark, data_dir, "runs", *SPARK_OUTCOME_TABLES)
    )


def run_app_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the cluster application launched by each Spark run."""
    return launcher.launcher_status(
        read_table(spark, data_dir, "launcher_events")
    ).select("run_id", "app_id")


def run_terminal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launcher's terminal state for each Spark run."""
    return launcher.launcher_status(
        read_table(spark, data_dir, "launcher_events")
    ).select("run_id", "terminal_state")


def app_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callbacks whose application id differs from the first one reported for the run."""
    return launcher.app_id_drift(read_table(spark, data_dir, "launcher_events"))


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each launcher state, per cluster."""
    return launcher.state_durations(
        *read_tables(spark, data_dir, "launcher_events", "runs")
    )


def event_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the callback feed."""
    return launcher.event_feed_audit(read_table(spark, data_dir, "launcher_events"))


def app_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored history reports and flag malformed response bodies."""
    return reports.app_report_scan(read_table(spark, data_dir, "app_reports_raw"))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure message signatures with their frequency and first occurrence."""
    return reports.failure_signatures(read_table(spark, data_dir, "app_reports_raw"))


def run_report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each Spark run to its application's current report."""
    return outcomes.run_report_lookup(
        *read_tables(spark, data_dir, *SPARK_OUTCOME_TABLES)
    )


def run_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish Spark run outcomes and diagnostics, and quarantine malformed reports."""
    output_dir = output_dir or scratch_folder(spark, "outcomes")
    return outcomes.publish_outcomes(
        *read_tables(spark, data_dir, *SPARK_OUTCOME_TABLES), output_dir
    )


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster diagnostics for ended runs whose report has a status other than ``SUCCEEDED``."""
    return outcomes.run_diagnostics(
        *read_tables(spark, data_dir, *SPARK_OUTCOME_TABLES)
    )


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare launcher states with report statuses, per cluster."""
    return outcomes.verdict_conflicts(
        *read_tables(spark, data_dir, "runs", *SPARK_OUTCOME_TABLES)
    )


def report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the first request to each cluster's history service returns a conclusive status."""
    return outcomes.report_readiness(
        *read_tables(spark, data_dir, "runs", *SPARK_OUTCOME_TABLES)
    )


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that stopped sending callbacks before reaching a terminal state."""
    return outcomes.stuck_runs(*read_tables(spark, data_dir, *SPARK_OUTCOME_TABLES))


def silent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed applications that the scheduler marked successful, and count their dependent runs."""
    return outcomes.silent_failures(
        *read_tables(spark, data_dir, "runs", *SPARK_OUTCOME_TABLES, "flow_edges")
    )


def daily_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates per day, project and job type, with subtotals."""
    return reliability.daily_success_rates(decided_runs(spark, data_dir))


def execution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each flow execution."""
    return reliability.execution_outcomes(decided_runs(spark, data_dir))


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry counts, recovery counts and time spent on retries, per job."""
    return reliability.retry_effectiveness(decided_runs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery."""
    return reliability.failure_streaks(decided_runs(spark, data_dir))


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that were much slower than the job's recent baseline."""
    return timing.duration_regressions(read_table(spark, data_dir, "runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that overlapped other runs of the same job."""
    return timing.overlapping_runs(read_table(spark, data_dir, "runs"))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly p50, p95 and p99 run durations."""
    return timing.duration_percentiles(read_table(spark, data_dir, "runs"))


def active_counts_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active job and user counts per cluster over a rolling seven-day window."""
    return timing.active_counts_rolling(read_table(spark, data_dir, "runs"))


def run_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's application name on the cluster."""
    return resources.run_label(read_table(spark, data_dir, "runs"))


def sql_run_cluster_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cluster applications to the SQL runs that submitted them."""
    return resources.sql_run_cluster_apps(
        *read_tables(spark, data_dir, "runs", "cluster_apps")
    )


def abandoned_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that kept running after their launcher terminated abnormally."""
    return resources.abandoned_apps(
        *read_tables(spark, data_dir, "launcher_events", "cluster_apps")
    )


def project_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly cluster usage per project."""
    return resources.project_chargeback(
        *read_tables(spark, data_dir, "cluster_apps", "runs", "launcher_events")
    )


def cluster_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly application concurrency per cluster."""
    return resources.cluster_concurrency(read_table(spark, data_dir, "cluster_apps"))


def executor_memory_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to raise, lower or keep each Spark job's executor memory."""
    tables = read_tables(
        spark, data_dir, "runs", "run_props", "launcher_events", "cluster_apps"
    )
    return resources.executor_memory_sizing(*tables)


def flow_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological levels of each flow and identify jobs that can never start."""
    return flows.flow_levels(read_table(spark, data_dir, "flow_edges"))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downstream jobs blocked by each final failure."""
    return flows.failure_impact(
        decided_runs(spark, data_dir), read_table(spark, data_dir, "flow_edges")
    )


def execution_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs on each execution's critical path."""
    return flows.execution_critical_path(
        *read_tables(spark, data_dir, "runs", "flow_edges")
    )


def job_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge raw log lines into entries and publish them as a table partitioned by day."""
    output_dir = output_dir or scratch_folder(spark, "log-entries")
    return logs.publish_log_entries(read_table(spark, data_dir, "job_logs"), output_dir)


def first_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first error and the log lines just before it."""
    return logs.first_error_context(read_table(spark, data_dir, "job_logs"))


def log_app_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract application ids from the logs and reconcile them with the callbacks."""
    return logs.log_app_id_recovery(
        *read_tables(spark, data_dir, "job_logs", "launcher_events")
    )


def log_password_redaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the logs with database passwords redacted."""
    output_dir = output_dir or scratch_folder(spark, "redaction")
    redacted = logs.redact_passwords(
        *read_tables(spark, data_dir, "job_logs", "run_props")
    )
    return replace_table(redacted, f"{output_dir}/redacted_logs")


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent log message patterns."""
    return logs.frequent_log_messages(read_table(spark, data_dir, "job_logs"))
