"""Admission rules that a SQL run must pass before it starts, evaluated in batch across all runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.config.settings import CONNECTION_KEYS, with_fallbacks, with_properties
from jobdeck.functions.runs import cluster_label, is_sql_run
from jobdeck.functions.values import parse_memory_bytes, null_if_empty
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import replace_tables

# Initial and maximum heap sizes of the SQL client when the job does not set them.
DEFAULT_XMS = "64M"
DEFAULT_XMX = "256M"

ADMITTED = "admitted"

_HEAP_KEYS = {"xms": "Xms", "xmx": "Xmx"}
_SOURCE_KEYS = {"script": "script", "query": "query"}


def invalid_sql_runs(runs: DataFrame, props: DataFrame) -> DataFrame:
    """Return SQL runs that specify ``both`` a script and an inline query, or ``neither``."""
    sql_runs = with_properties(runs.filter(is_sql_run()), props, _SOURCE_KEYS)
    return sql_runs.select("run_id", _source_violation().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def memory_limit_audit(
    runs: DataFrame, props: DataFrame, limits: DataFrame
) -> DataFrame:
    """Check each SQL run's heap sizes against its cluster's limits. Missing or unparseable limits are not enforced."""
    heap_sizes = _with_heap_sizes(
        with_properties(runs.filter(is_sql_run()), props, _HEAP_KEYS), limits
    )
    return heap_sizes.select(
        "run_id",
        "xms_bytes",
        "xmx_bytes",
        F.coalesce(_heap_violation(), F.lit("ok")).alias("verdict"),
    )


def admitted_runs(runs: DataFrame, props: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the SQL runs that pass all admission rules."""
    sql_runs = _with_heap_sizes(
        with_properties(runs.filter(is_sql_run()), props, _HEAP_KEYS | _SOURCE_KEYS),
        limits,
    )
    return sql_runs.filter(
        F.coalesce(_heap_violation(), _source_violation()).isNull()
    ).select(runs.columns)


def evaluate_admissions(
    runs: DataFrame, props: DataFrame, limits: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Return each SQL run's first rule violation or, if admitted, its source, connection and label.

    Passwords are never read.
    """
    sql_runs = (
        with_properties(
            runs.filter(is_sql_run()),
            props,
            _HEAP_KEYS | _SOURCE_KEYS | CONNECTION_KEYS,
        )
        .transform(with_fallbacks, fallbacks, CONNECTION_KEYS)
        .transform(_with_heap_sizes, limits)
        .withColumn(
            "decision",
            F.coalesce(_heap_violation(), _source_violation(), F.lit(ADMITTED)),
        )
    )
    detail_exprs = {
        "source_kind": F.when(F.col("script") != "", "script").otherwise("query"),
        "source_text": F.coalesce(null_if_empty("script"), "query"),
        **{column: F.col(column) for column in CONNECTION_KEYS},
        "label": cluster_label(),
    }
    is_admitted = F.col("decision") == ADMITTED
    detail_cols = [
        F.when(is_admitted, value).alias(name) for name, value in detail_exprs.items()
    ]
    return sql_runs.select("run_id", "decision", *detail_cols)


def publish_admissions(decisions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``admitted_runs`` and ``refused_runs`` tables and return their union."""
    decisions = materialize(decisions)
    is_admitted = F.col("decision") == ADMITTED
    admitted, refused = replace_tables(
        output_dir,
        admitted_runs=decisions.filter(is_admitted),
        refused_runs=decisions.filter(~is_admitted).select("run_id", "decision"),
    )
    return admitted.unionByName(refused, allowMissingColumns=True)


def _with_heap_sizes(sql_runs: DataFrame, limits: DataFrame) -> DataFrame:
    parsed_limits = limits.withColumns(
        {limit: parse_memory_bytes(limit) for limit in ("max_xms", "max_xmx")}
    )
    return sql_runs.join(parsed_limits, "cluster_id", "left").withColumns(
        {
            "xms_bytes": parse_memory_bytes(F.coalesce("xms", F.lit(DEFAULT_XMS))),
            "xmx_bytes": parse_memory_bytes(F.coalesce("xmx", F.lit(DEFAULT_XMX))),
        }
    )


def _heap_violation() -> Column:
    return (
        F.when(F.isnull("xms_bytes") | F.isnull("xmx_bytes"), "unparseable")
        .when(F.col("xms_bytes") > F.col("max_xms"), "xms_exceeded")
        .when(F.col("xmx_bytes") > F.col("max_xmx"), "xmx_exceeded")
    )


def _source_violation() -> Column:
    has_script = null_if_empty("script").isNotNull()
    has_query = null_if_empty("query").isNotNull()
    return F.when(has_script & has_query, "both").when(
        ~has_script & ~has_query, "neither"
    )
