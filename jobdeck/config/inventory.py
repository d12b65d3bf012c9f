"""Inventories derived from run properties: misspelt keys, artifacts, scripts and database accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.config.settings import CONNECTION_KEYS, with_fallbacks, with_properties
from jobdeck.functions.properties import (
    CLIENT_FLAG_PREFIX,
    SETTING_PREFIX,
    SPARK_FLAG_PREFIX,
    VARIABLE_PREFIX,
)
from jobdeck.functions.runs import JOB_KEY_COLUMNS, is_sql_run
from jobdeck.functions.values import ascii_lower, extract_first_match
from jobdeck.history.logs import redact_passwords
from jobdeck.operators.skew import spread_join

# The property keys and key prefixes that each job type reads. Anything else is silently ignored.
COMMON_KEYS = ("type", "retries", "working.dir")
KNOWN_KEYS = {
    "sql": (
        *COMMON_KEYS,
        "query",
        "script",
        "db.url",
        "user.name",
        "passowrd",
        "driver.class",
        "Xms",
        "Xmx",
        "classpath",
        "global.classpaths",
        "jvm.args",
        "global.jvm.args",
        "main.args",
    ),
    "spark": (
        *COMMON_KEYS,
        "spark.jar",
        "spark.main.class",
        "spark.properties.file",
        "spark.home",
        "spark.mode",
        "spark.master",
        "spark.app.name",
        "spark.files",
        "spark.app.arguments",
    ),
}
KNOWN_PREFIXES = {
    "sql": (VARIABLE_PREFIX, SETTING_PREFIX, CLIENT_FLAG_PREFIX),
    "spark": (SPARK_FLAG_PREFIX,),
}

# Maps each property key that references artifacts to its artifact kind.
ARTIFACT_KINDS = {
    "spark.jar": "jar",
    "spark.files": "file",
    "classpath": "classpath",
    "global.classpaths": "classpath",
}

MAX_SUGGESTION_EDITS = 2

_JDBC_URL_PATTERN = (
    r"\Ajdbc:[A-Za-z0-9]+://([A-Za-z0-9.-]+)(?::([0-9]{1,5}))?(?:/([^;?]*)|[;?]|\z)"
)


def unknown_prop_keys(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Return unknown keys per job type, with usage counts and a suggested correction based on edit distance."""
    supported_runs = runs.filter(F.col("job_type").isin(*KNOWN_KEYS)).select(
        "run_id", "job_type", "project"
    )
    key = F.col("prop_key")
    known_keys = _array_for_job_type(KNOWN_KEYS)
    known_prefixes = _array_for_job_type(KNOWN_PREFIXES)
    prefix = F.left(key, F.instr(key, "."))

    def with_edit_distance(known_key: Column) -> Column:
        return F.struct(
            F.levenshtein(ascii_lower(key), F.lower(known_key)).alias("edits"),
            known_key.alias("key"),
        )

    return (
        spread_join(
            props.filter(~key.isin(*COMMON_KEYS)),
            supported_runs,
            ["run_id"],
            "inner",
            spread_by="prop_key",
        )
        .filter(
            ~F.array_contains(known_keys, key)
            & ~F.array_contains(known_prefixes, prefix)
        )
        .groupBy("job_type", "prop_key")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("project").alias("project_count"),
        )
        .withColumn("nearest", F.array_min(F.transform(known_keys, with_edit_distance)))
        .withColumn(
            "suggestion",
            F.when(
                F.col("nearest.edits") <= MAX_SUGGESTION_EDITS, F.col("nearest.key")
            ),
        )
        .drop("nearest")
    )


def artifact_usage(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Aggregate usage counts and first and last use of each project's jars, extra files and classpath entries."""
    kind = F.create_map(
        *[F.lit(text) for pair in ARTIFACT_KINDS.items() for text in pair]
    )[F.col("prop_key")]
    paths = F.when(kind == "jar", F.array("prop_value")).otherwise(
        F.split("prop_value", ",")
    )
    run_artifacts = (
        props.filter(F.col("prop_key").isin(*ARTIFACT_KINDS))
        .select("run_id", kind.alias("kind"), F.explode(paths).alias("path"))
        .withColumn("path", F.trim("path"))
        .filter("path != ''")
        .distinct()
    )
    return (
        run_artifacts.join(runs, "run_id")
        .groupBy("project", "kind", "path")
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct(F.struct(*JOB_KEY_COLUMNS)).alias("job_count"),
            F.min("started_at").alias("first_used"),
            F.max("started_at").alias("last_used"),
        )
    )


def connection_inventory(
    runs: DataFrame, props: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """List the servers, databases and accounts used by SQL runs. URL options may contain secrets and are omitted."""
    return (
        _parse_connections(runs, props, fallbacks)
        .groupBy("host", "port", "db_name", "user_name")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.col("exit_code") != 0).alias("failed_count"),
            F.count_distinct("project").alias("project_count"),
            F.max("started_at").alias("last_used"),
        )
    )


def exposed_accounts(
    runs: DataFrame, props: DataFrame, fallbacks: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return the database accounts whose SQL runs leaked a password into their logs.

    Redacting the logs does not undo the leak, so these passwords should be rotated.
    """
    leaks = (
        redact_passwords(logs, props)
        .filter("changed")
        .groupBy("run_id")
        .agg(F.count("*").alias("lines"))
    )
    return (
        _parse_connections(runs, props, fallbacks)
        .join(leaks, "run_id")
        .groupBy("host", "user_name")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("project").alias("project_count"),
            F.min("started_at").alias("first_exposed"),
            F.max("started_at").alias("last_exposed"),
        )
    )


def script_usage(runs: DataFrame, props: DataFrame, scripts: DataFrame) -> DataFrame:
    """Classify each script, uploaded or referenced by a SQL run, as ``in_use``, ``unused`` or ``never_uploaded``."""
    script_runs = with_properties(
        runs.filter(is_sql_run()), props, {"script_path": "script"}
    ).filter("script_path != ''")
    script_events = script_runs.select(
        "project", "script_path", "started_at"
    ).unionByName(
        scripts.select("project", "script_path", "uploaded_at"),
        allowMissingColumns=True,
    )
    status = F.when(F.isnull("last_used"), "unused").when(
        F.isnull("last_uploaded"), "never_uploaded"
    )
    return (
        script_events.groupBy("project", "script_path")
        .agg(
            F.count("uploaded_at").alias("version_count"),
            F.max("uploaded_at").alias("last_uploaded"),
            F.count("started_at").alias("run_count"),
            F.max("started_at").alias("last_used"),
        )
        .withColumn("status", status.otherwise("in_use"))
    )


def _parse_connections(
    runs: DataFrame, props: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Return SQL runs with ``user_name`` and the ``host``, ``port`` and ``db_name`` parsed from a valid JDBC URL."""
    keys = {column: CONNECTION_KEYS[column] for column in ("db_url", "user_name")}
    return with_fallbacks(
        with_properties(runs.filter(is_sql_run()), props, keys), fallbacks, keys
    ).withColumns(
        {
            "host": F.lower(extract_first_match("db_url", _JDBC_URL_PATTERN, 1)),
            "port": extract_first_match("db_url", _JDBC_URL_PATTERN, 2).cast("int"),
            "db_name": extract_first_match("db_url", _JDBC_URL_PATTERN, 3),
        }
    )


def _array_for_job_type(values_by_job_type: dict[str, tuple[str, ...]]) -> Column:
    """Look up the row's job type in ``values_by_job_type`` and return its values as an array column."""
    entries = [
        F.lit(part)
        for job_type, values in values_by_job_type.items()
        for part in (job_type, list(values))
    ]
    return F.create_map(*entries)[F.col("job_type")]
