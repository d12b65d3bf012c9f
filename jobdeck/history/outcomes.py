"""Run outcomes derived from the launcher's terminal state and the cluster's application report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.reports import (
    FAILED_STATUSES,
    SUCCEEDED,
    conflict,
    is_conclusive_status,
    strict_success,
    success,
)
from jobdeck.functions.runs import FLOW_KEY_COLUMNS, is_spark_run
from jobdeck.functions.times import seconds_between
from jobdeck.history.launcher import launcher_status
from jobdeck.history.reports import (
    REPORT_COLUMNS,
    current_reports,
    get_malformed_fetches,
    parse_fetches,
    report_ordering_struct,
)
from jobdeck.operators.ordered import running, count_agg
from jobdeck.operators.skew import optional_lookup, semi_join, spread_join
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import replace_tables

STUCK_AFTER_SECONDS = 6 * 3600


def run_report_lookup(events: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Left join each run to its application's current report. ``has_report`` includes malformed responses."""
    reports = current_reports(parse_fetches(raw_reports), *REPORT_COLUMNS).withColumn(
        "fetched", F.lit(True)
    )
    return optional_lookup(launcher_status(events), reports, "app_id").select(
        "run_id", "app_id", F.isnotnull("fetched").alias("has_report"), *REPORT_COLUMNS
    )


def run_outcome(events: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Return the scheduler's outcome, a strict outcome and a launcher/report conflict flag per run in ``events``."""
    return _verdicts(_with_reports(launcher_status(events), parse_fetches(raw_reports)))


def run_diagnostics(events: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Return cluster diagnostics for ended runs whose report has a status other than ``SUCCEEDED``."""
    return _select_failure_diagnostics(
        _with_reports(
            launcher_status(events), parse_fetches(raw_reports), "diagnostics"
        )
    )


def publish_outcomes(
    events: DataFrame, raw_reports: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``verdicts``, ``diagnostics`` and ``malformed_reports`` tables, and return ``verdicts``."""
    parsed_reports = materialize(parse_fetches(raw_reports))
    runs_with_reports = materialize(
        _with_reports(launcher_status(events), parsed_reports, "diagnostics")
    )
    verdicts, *_ = replace_tables(
        output_dir,
        verdicts=_verdicts(runs_with_reports),
        diagnostics=_select_failure_diagnostics(runs_with_reports),
        malformed_reports=get_malformed_fetches(parsed_reports),
    )
    return verdicts


def with_verdict(
    runs: DataFrame, events: DataFrame, raw_reports: DataFrame
) -> DataFrame:
    """Add a ``failed`` column, null if unknown. Spark runs use their outcome; other runs use their exit code."""
    outcomes = run_outcome(events, raw_reports).select("run_id", "success")
    is_failed = F.when(is_spark_run(), ~F.col("success")).otherwise(
        F.col("exit_code") != 0
    )
    return (
        runs.join(outcomes, "run_id", "left")
        .withColumn("failed", is_failed)
        .drop("success")
    )


def verdict_conflicts(
    runs: DataFrame, events: DataFrame, raw_reports: DataFrame
) -> DataFrame:
    """Count runs by cluster, launcher state and report status, and flag conflicting combinations."""
    cluster_total = F.sum("run_count").over(Window.partitionBy("cluster_id"))
    return (
        run_outcome(events, raw_reports)
        .join(runs.select("run_id", "cluster_id"), "run_id", "left")
        .groupBy("cluster_id", "terminal_state", "final_status")
        .agg(F.count("*").alias("run_count"))
        .withColumns(
            {"share": F.col("run_count") / cluster_total, "conflict": conflict()}
        )
    )


def report_readiness(
    runs: DataFrame, events: DataFrame, raw_reports: DataFrame
) -> DataFrame:
    """Count, per cluster, how often the first report fetched for an ended run had a conclusive status.

    The scheduler fetches the report only once. ``missed_rescues`` counts the runs it marks as failed that a later
    response would have marked as successful, which measures the benefit of retrying the fetch.
    """
    app_statuses = (
        parse_fetches(raw_reports)
        .groupBy("app_id")
        .agg(
            F.min_by("final_status", "fetch_no").alias("first_status"),
            F.max(report_ordering_struct("final_status"))["final_status"].alias(
                "final_status"
            ),
        )
    )
    first_conclusive = is_conclusive_status("first_status")
    latest_conclusive = is_conclusive_status("final_status")
    initially_failed = (F.col("terminal_state") != callbacks.FINISHED) & ~F.col(
        "first_status"
    ).eqNullSafe(SUCCEEDED)
    return (
        optional_lookup(
            launcher_status(events).dropna(subset=["app_id", "terminal_state"]),
            app_statuses,
            "app_id",
        )
        .join(runs.select("run_id", "cluster_id"), "run_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(first_conclusive).alias("settled_at_once"),
            F.count_if(~first_conclusive & latest_conclusive).alias("settled_later"),
            F.count_if(~first_conclusive & ~latest_conclusive).alias("unsettled"),
            F.count_if(initially_failed & success()).alias("missed_rescues"),
        )
    )


def stuck_runs(events: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Return unfinished runs with no callback for over six hours, along with their report status.

    The scheduler waits for a terminal state without a timeout. The latest callback timestamp across all runs is
    used as the current time.
    """
    now = events.select(F.max("ts")).scalar()
    stalled_runs = (
        events.groupBy("run_id")
        .agg(
            F.bool_or(callbacks.is_terminal_event()).alias("ended"),
            F.max_by("state", "seq").alias("last_state"),
            F.max_by("ts", "seq").alias("last_ts"),
            F.min(callbacks.app_id_struct())["app_id"].alias("app_id"),
        )
        .withColumn("silence", seconds_between("last_ts", now))
        .filter(~F.col("ended") & (F.col("silence") > STUCK_AFTER_SECONDS))
    )
    silent_seconds = F.col("silence").cast("double").alias("silent_seconds")
    return _with_reports(stalled_runs, parse_fetches(raw_reports)).select(
        "run_id", "last_state", "last_ts", silent_seconds, "app_id", "final_status"
    )


def silent_failures(
    runs: DataFrame, events: DataFrame, raw_reports: DataFrame, flow_edges: DataFrame
) -> DataFrame:
    """Return runs marked successful despite a failed report, with the number of dependent runs started after them."""
    undetected_failures = materialize(
        run_outcome(events, raw_reports)
        .filter(
            (F.col("terminal_state") == callbacks.FINISHED)
            & F.col("final_status").isin(*FAILED_STATUSES)
        )
        .join(runs, "run_id")
        .select(
            "run_id",
            "exec_id",
            "app_id",
            "final_status",
            "started_at",
            *FLOW_KEY_COLUMNS,
            F.col("job_id").alias("depends_on")
        )
    )
    # Insert a marker row for each failure into every dependent job's timeline, then count the runs that follow it.
    timeline_columns = ["exec_id", "job_id", "started_at", "run_id"]
    dependent_jobs = spread_join(
        undetected_failures,
        flow_edges.distinct(),
        [*FLOW_KEY_COLUMNS, "depends_on"],
        "inner",
        spread_by="run_id",
    )
    markers = dependent_jobs.select(*timeline_columns, F.lit(True).alias("is_marker"))
    execution_runs = semi_join(runs, undetected_failures, "exec_id").select(
        *timeline_columns, F.lit(False).alias("is_marker")
    )
    timelines = running(
        materialize(markers.union(execution_runs)),
        ["exec_id", "job_id"],
        ["started_at", "is_marker", "run_id"],
        after={"later_runs": count_agg(~F.col("is_marker"))},
    )
    dependent_counts = (
        timelines.filter("is_marker")
        .groupBy("run_id")
        .agg(F.sum("later_runs").alias("dependent_runs"))
    )
    return undetected_failures.join(dependent_counts, "run_id", "left").select(
        "run_id",
        "exec_id",
        "app_id",
        "final_status",
        F.zeroifnull("dependent_runs").alias("dependent_runs"),
    )


def _with_reports(
    run_statuses: DataFrame, parsed_reports: DataFrame, *extra_columns: str
) -> DataFrame:
    return optional_lookup(
        run_statuses,
        current_reports(parsed_reports, "final_status", *extra_columns),
        "app_id",
    )


def _verdicts(runs_with_reports: DataFrame) -> DataFrame:
    return runs_with_reports.select(
        "run_id", "app_id", "terminal_state", "final_status"
    ).withColumns(
        {
            "success": success(),
            "strict_success": strict_success(),
            "conflict": conflict(),
        }
    )


def _select_failure_diagnostics(runs_with_reports: DataFrame) -> DataFrame:
    is_unsuccessful = F.col("terminal_state").isNotNull() & (
        F.col("final_status") != SUCCEEDED
    )
    return runs_with_reports.filter(is_unsuccessful).select(
        "run_id", "final_status", "diagnostics"
    )
