"""Run SQL jobs and user transforms on Spark, as configured in their properties files."""

from jobdeck.jobs.definition import CheckFailed, Job, JobError, RunIdentity
from jobdeck.jobs.runner import JobResult, backfill, run_job, run_steps, run_together
from jobdeck.jobs.sql import SqlSession, StatementError, sql_query, sql_script
from jobdeck.jobs.transform import table_transform

__all__ = [
    "CheckFailed",
    "Job",
    "JobError",
    "JobResult",
    "RunIdentity",
    "SqlSession",
    "StatementError",
    "backfill",
    "run_job",
    "run_steps",
    "run_together",
    "sql_query",
    "sql_script",
    "table_transform",
]
