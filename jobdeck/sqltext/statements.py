"""Statement parsing for stored SQL scripts and fingerprinting for inline queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.runs import is_sql_run
from jobdeck.functions.sql_text import mask_constants, split_statements
from jobdeck.functions.times import duration_seconds_or_zero
from jobdeck.functions.values import ascii_lower

# Statements from the legacy warehouse dialect that Spark rejects.
UNSUPPORTED_STATEMENTS = ("CREATE INDEX", "CREATE TEMPORARY MACRO", "LOCK TABLE")


def script_statements(scripts: DataFrame) -> DataFrame:
    """Return one row per statement in each script version, with its verb and a flag if unsupported by Spark."""
    unsupported_pattern = "|".join(
        prefix.replace(" ", r"\s+") for prefix in UNSUPPORTED_STATEMENTS
    )
    return scripts.select(
        "script_id", F.posexplode(split_statements("body")).alias("index", "statement")
    ).select(
        "script_id",
        (F.col("index") + 1).alias("position"),
        "statement",
        F.upper(F.regexp_extract("statement", r"\A[A-Za-z]*", 0)).alias("verb"),
        F.col("statement")
        .rlike(rf"(?i)\A(?:{unsupported_pattern})(?!\w)")
        .alias("unsupported"),
    )


def query_fingerprints(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Aggregate run metrics by inline query fingerprint, ignoring literals, comments, case and whitespace."""
    queries = props.filter("prop_key = 'query' AND prop_value != ''").dropDuplicates(
        ["run_id"]
    )
    return (
        runs.filter(is_sql_run())
        .join(
            queries.select("run_id", mask_constants("prop_value").alias("shape")),
            "run_id",
        )
        .groupBy(ascii_lower("shape").alias("fingerprint"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_distinct("project").alias("project_count"),
            F.count_if(F.col("exit_code") != 0).alias("failed_count"),
            F.sum(duration_seconds_or_zero("started_at", "ended_at"))
            .cast("double")
            .alias("total_seconds"),
        )
    )
