"""Run jobs individually, concurrently or as resumable steps, and report their results."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

from jobdeck.functions.properties import VARIABLE_PREFIX
from jobdeck.jobs.definition import Job, JobError
from jobdeck.jobs.sql import StatementError, execute_sql_job
from jobdeck.jobs.transform import execute_transform_job
from jobdeck.session import run_concurrently
from jobdeck.sources.files import Progress

log = logging.getLogger(__name__)

_JOB_HANDLERS = {"sql": execute_sql_job, "spark": execute_transform_job}
_JOB_DESCRIPTION_KEY = "spark.job.description"

# PySpark writes query errors, including the surrounding SQL, to these loggers before raising.
_QUERY_ERROR_LOGGERS = ("SQLQueryContextLogger", "DataFrameQueryContextLogger")


@dataclass(frozen=True)
class JobResult:
    """The outcome of a job. Passwords are masked in ``diagnostics``, and ``failed_statements`` are 1-based."""

    exit_code: int = 0
    diagnostics: str = ""
    failed_statements: tuple[int, ...] = ()

    @property
    def failed_statement(self) -> int | None:
        return min(self.failed_statements, default=None)

    @property
    def succeeded(self) -> bool:
        return self.exit_code == 0

    def check(self) -> None:
        """Raise ``JobError`` if the job failed."""
        if not self.succeeded:
            raise JobError(self.diagnostics)


def run_job(spark: SparkSession, job: Job) -> JobResult:
    """Run a sql or spark job with ``cluster_name`` as its description. Any error becomes a non-zero exit code."""
    label = job.label
    try:
        handler = _JOB_HANDLERS.get(job.get("type"))
        if handler is None:
            raise JobError(f"type must be one of {', '.join(_JOB_HANDLERS)}")
        with _job_description_context(spark, job.cluster_name), _suppress_password_logs(
            job
        ):
            handler(spark, job)
    except Exception as error:
        job_error = (
            error
            if isinstance(error, JobError)
            else JobError(f"{type(error).__name__}: {error}")
        )
        diagnostics = job.scrub(str(job_error))
        log.error("%s failed: %s", label, diagnostics)
        return JobResult(
            job_error.exit_code,
            diagnostics,
            error.positions if isinstance(error, StatementError) else (),
        )
    log.info("%s succeeded", label)
    return JobResult()


def run_together(spark: SparkSession, jobs: Iterable[Job]) -> list[JobResult]:
    """Run jobs concurrently, each with its own session, name and result. A failure does not stop the other jobs."""
    return run_concurrently(spark, *[partial(run_job, spark, job) for job in jobs])


def run_steps(
    spark: SparkSession, steps: Mapping[str, Job], progress_dir: str
) -> JobResult:
    """Run named steps in order, skipping those already completed and stopping at the first failure."""
    progress = Progress(spark, progress_dir)
    for name, job in steps.items():
        if progress.is_done(name):
            log.info("skipping %s, which already succeeded", name)
            continue
        result = run_job(spark, job)
        if not result.succeeded:
            return result
        progress.record(name)
    return JobResult()


def backfill(
    spark: SparkSession,
    job: Job,
    date_ranges: Iterable[tuple[date, date]],
    progress_dir: str,
) -> JobResult:
    """Run a SQL job once per date range, passing the bounds as the variables ``first_day`` and ``last_day``."""
    steps = {
        f"{start}_{end}": with_date_range(job, start, end) for start, end in date_ranges
    }
    return run_steps(spark, steps, progress_dir)


def split_date_range(
    start_date: date, end_date: date, max_days: int
) -> list[tuple[date, date]]:
    """Split a date range into consecutive ranges of at most ``max_days`` days. All bounds are inclusive."""
    starts = (
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, max_days)
    )
    return [
        (start, min(start + timedelta(days=max_days - 1), end_date)) for start in starts
    ]


def with_date_range(job: Job, start: date, end: date) -> Job:
    return job.override(
        {
            f"{VARIABLE_PREFIX}first_day": str(start),
            f"{VARIABLE_PREFIX}last_day": str(end),
        }
    )


@contextmanager
def _job_description_context(spark: SparkSession, label: str) -> Iterator[None]:
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty(_JOB_DESCRIPTION_KEY)
    sc.setJobDescription(label)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


@contextmanager
def _suppress_password_logs(job: Job) -> Iterator[None]:
    def is_safe_to_log(record: logging.LogRecord) -> bool:
        text = f"{record.getMessage()} {record.exc_info[1] if record.exc_info else ''}"
        return job.scrub(text) == text

    loggers = [PySparkLogger.getLogger(name) for name in _QUERY_ERROR_LOGGERS]
    for logger in loggers:
        logger.addFilter(is_safe_to_log)
    try:
        yield
    finally:
        for logger in loggers:
            logger.removeFilter(is_safe_to_log)
