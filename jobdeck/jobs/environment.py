"""Session isolation and input loading shared by SQL and transform jobs."""

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobdeck.jobs.definition import Job
from jobdeck.sources.exports import read_file
from jobdeck.sources.jdbc import Connection, Ranges, jdbc_scan

log = logging.getLogger(__name__)

# A job inherits the caller's time zone, tuning and data access settings, but not the caller's SQL semantics.
_INHERITED_PREFIXES = (
    "spark.sql.session.timeZone",
    "spark.sql.shuffle.",
    "spark.sql.adaptive.",
    "spark.sql.files.max",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.catalog.",
    "spark.sql.defaultCatalog",
    "spark.checkpoint.dir",
    "spark.jobdeck.",
    "fs.",
)

# Tuning keys for legacy engines. They can be read from SQL, but Spark ignores them.
_LEGACY_PREFIXES = ("hive.", "mapred.", "mapreduce.", "tez.")

_IMMUTABLE_CONFIG_ERRORS = ("CANNOT_MODIFY_CONFIG", "CANNOT_MODIFY_STATIC_CONFIG")


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that shares the cluster and catalog but has isolated settings and temporary views."""
    child = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_INHERITED_PREFIXES)
    }
    for key, value in {**inherited, **settings}.items():
        if child.conf.get(key, None) != value:
            apply_setting(child, key, value)
    return child


def apply_setting(session: SparkSession, key: str, value: str) -> None:
    """Apply a runtime setting, logging a warning if it cannot take effect."""
    if key.startswith(_LEGACY_PREFIXES):
        log.warning("%s tunes another engine and has no effect on Spark", key)
    try:
        session.conf.set(key, value)
    except AnalysisException as error:
        if error.getCondition() not in _IMMUTABLE_CONFIG_ERRORS:
            raise
        log.warning(
            "%s has no effect once the application runs; pass it to spark-submit", key
        )


def read_inputs(session: SparkSession, job: Job) -> dict[str, DataFrame]:
    """Read the job's inputs as DataFrames, keyed by name.

    ``input.NAME`` is a path, with an optional ``schema.NAME``. ``db.table.NAME`` and ``db.query.NAME`` read from the
    job's database over JDBC, optionally partitioned by ``db.ranges.NAME`` for parallel reads.
    """
    inputs = {
        name: read_file(session, job.resolve_data(path), job.get(f"schema.{name}"))
        for name, path in job.namespace("input.").items()
    }
    tables = job.namespace("db.table.")
    queries = job.namespace("db.query.")
    if job.get("db.url") and not tables and not queries:
        log.warning(
            "db.url has no effect without db.table or db.query; the job runs on Spark's own catalog"
        )
    ranges = {
        name: Ranges.parse(spec) for name, spec in job.namespace("db.ranges.").items()
    }
    for name in {**tables, **queries}:
        connection = Connection.resolve(job.properties, job.system)
        inputs[name] = jdbc_scan(
            session, connection, tables.get(name), queries.get(name), ranges.get(name)
        )
    return inputs
