"""Reliability metrics for jobs and flows. Every report expects the ``failed`` column added by ``with_verdict``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.runs import JOB_KEY_COLUMNS, RUN_ORDER_COLUMNS
from jobdeck.functions.times import (
    truncate_to_day,
    seconds_between,
    duration_seconds_or_zero,
)
from jobdeck.operators.ordered import min_agg, running
from jobdeck.sources.scratch import materialize


def daily_success_rates(runs: DataFrame) -> DataFrame:
    """Compute outcome counts and success rates, rolled up from day, project and job type (``level`` 0) to total (3)."""
    failed = F.col("failed")
    return (
        runs.groupBy(
            truncate_to_day("started_at").alias("run_day"), "project", "job_type"
        )
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(~failed).alias("succeeded"),
            F.count_if(failed).alias("failed"),
            F.count_if(failed.isNull()).alias("unknown"),
        )
        .rollup("run_day", "project", "job_type")
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            *[
                F.sum(name).alias(name)
                for name in ("run_count", "succeeded", "failed", "unknown")
            ],
        )
        .select(
            "level",
            "run_day",
            "project",
            "job_type",
            "run_count",
            "succeeded",
            "failed",
            "unknown",
        )
        .withColumn(
            "success_rate", F.try_divide("succeeded", F.col("succeeded") + failed)
        )
    )


def execution_outcomes(runs: DataFrame) -> DataFrame:
    """Return each flow execution's outcome and first failed job, based on the last attempt of each job."""
    jobs = runs.groupBy("exec_id", "job_id").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("attempt", *RUN_ORDER_COLUMNS, "failed")).alias("last"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.every(F.col("ended_at").isNotNull()).alias("all_ended"),
    )
    is_failed = F.col("last.failed")
    outcome = (
        F.when(F.some(is_failed), "failed")
        .when(F.some(is_failed.isNull()), "unknown")
        .otherwise("succeeded")
    )
    first_failure = F.min(
        F.when(is_failed, F.struct("last.started_at", "last.run_id", "job_id"))
    )
    return jobs.groupBy("exec_id").agg(
        F.sum("attempts").alias("run_count"),
        F.count("*").alias("job_count"),
        F.count_if(is_failed).alias("failed_jobs"),
        outcome.alias("outcome"),
        first_failure["job_id"].alias("first_failed_job"),
        F.min("started_at").alias("started_at"),
        F.when(F.every("all_ended"), F.max("ended_at")).alias("ended_at"),
    )


def retry_effectiveness(runs: DataFrame) -> DataFrame:
    """Count each job's failed first attempts that were retried and recovered, and sum the time spent on retries.

    A retry chain consists of all attempts of one job within one execution.
    """
    duration = duration_seconds_or_zero("started_at", "ended_at")
    retry_chains = runs.groupBy("exec_id", "job_id").agg(
        F.min(
            F.struct(
                "attempt",
                *RUN_ORDER_COLUMNS,
                "project",
                "flow_id",
                "failed",
                duration.alias("spent"),
            )
        ).alias("first"),
        F.max(F.struct("attempt", *RUN_ORDER_COLUMNS, "failed")).alias("last"),
        F.count("*").alias("attempts"),
        F.sum(duration).alias("spent"),
    )
    was_retried = F.col("first.failed") & (F.col("attempts") > 1)
    return retry_chains.groupBy("first.project", "first.flow_id", "job_id").agg(
        F.count("*").alias("chain_count"),
        F.count_if("first.failed").alias("first_failed"),
        F.count_if(was_retried).alias("retried"),
        F.count_if(was_retried & ~F.col("last.failed")).alias("recovered"),
        F.sum(F.col("spent") - F.col("first.spent"))
        .cast("double")
        .alias("retry_seconds"),
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures and their recovery runs, ignoring unknown outcomes."""
    known_outcomes = materialize(
        runs.filter("failed IS NOT NULL").select(
            *JOB_KEY_COLUMNS, *RUN_ORDER_COLUMNS, "failed"
        )
    )
    sort_key = F.struct(*RUN_ORDER_COLUMNS)
    # Gaps and islands: failures belong to the same streak exactly when they share the same next successful run.
    return (
        running(
            known_outcomes,
            JOB_KEY_COLUMNS,
            RUN_ORDER_COLUMNS,
            after={"recovery": min_agg(F.when(~F.col("failed"), sort_key))},
        )
        .filter("failed")
        .groupBy(*JOB_KEY_COLUMNS, "recovery")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("failed_runs"))
        .select(
            F.col("first.run_id").alias("first_run_id"),
            *JOB_KEY_COLUMNS,
            F.col("first.started_at").alias("began_at"),
            "failed_runs",
            F.col("recovery.run_id").alias("recovery_run_id"),
            seconds_between("first.started_at", "recovery.started_at")
            .cast("double")
            .alias("recovery_seconds"),
        )
    )
