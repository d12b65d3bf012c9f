"""Dependencies between SQL jobs, inferred from the tables that they read and write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.config.job_files import parse_file_properties
from jobdeck.config.settings import property_value
from jobdeck.config.sources import resolve_sql_sources
from jobdeck.functions.runs import FLOW_KEY_COLUMNS, JOB_KEY_COLUMNS
from jobdeck.functions.values import null_if_empty
from jobdeck.operators.graphs import reachable_from
from jobdeck.operators.ordered import max_agg, running
from jobdeck.operators.skew import fan_out_join, optional_lookup
from jobdeck.sources.scratch import materialize
from jobdeck.sqltext.lineage import current_scripts, table_access

_WRITER_COLUMNS = [f"writer_{column}" for column in JOB_KEY_COLUMNS]

# Tie-break order for table events with the same timestamp.
_LOAD_SUCCEEDS, _READ_STARTS, _LOAD_STARTS = range(3)


def stale_input_runs(
    runs: DataFrame, props: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Find runs that read a table whose latest load was ``unfinished`` or had ``failed`` when the run started.

    Tables that the run itself writes are ignored. ``last_good_at`` is when the last successful load ended. Reads and
    loads share one timeline per table, so the cost grows with the sum of their counts rather than the product.
    """
    sql_sources = resolve_sql_sources(runs, props, scripts).select(
        "run_id", "script_id", table_access("query").alias("inline")
    )
    run_access = (
        optional_lookup(
            sql_sources,
            scripts.select("script_id", table_access("body").alias("scripted")),
            "script_id",
        )
        .select("run_id", F.coalesce("inline", "scripted").alias("access"))
        .join(runs.select("run_id", "started_at", "ended_at", "exit_code"), "run_id")
        .withColumn(
            "table_name", F.explode(F.array_union("access.reads", "access.writes"))
        )
    )
    succeeded = (F.col("exit_code") == 0) & F.isnotnull("ended_at")
    load_events = F.when(succeeded, F.lit([_LOAD_STARTS, _LOAD_SUCCEEDS])).otherwise(
        F.lit([_LOAD_STARTS])
    )
    events = F.when(
        F.array_contains("access.writes", F.col("table_name")), load_events
    ).otherwise(F.lit([_READ_STARTS]))
    event = F.col("event")
    timelines = run_access.withColumn("event", F.explode(events)).select(
        "table_name",
        "run_id",
        "event",
        F.when(event == _LOAD_SUCCEEDS, F.col("ended_at"))
        .otherwise(F.col("started_at"))
        .alias("at"),
        F.when(
            event == _LOAD_STARTS,
            F.struct("started_at", "run_id", "ended_at", "exit_code"),
        ).alias("load"),
    )
    running_aggs = {
        "writer": max_agg("load"),
        "last_good_at": max_agg(F.when(event == _LOAD_SUCCEEDS, F.col("at"))),
    }
    is_unfinished = F.isnull("writer.ended_at") | (
        F.col("writer.ended_at") > F.col("at")
    )
    reason = (
        F.when(is_unfinished, "unfinished")
        .when(F.col("writer.exit_code") != 0, "failed")
        .alias("reason")
    )
    return (
        running(
            materialize(timelines),
            ["table_name"],
            ["at", "event", "run_id"],
            before=running_aggs,
        )
        .filter((event == _READ_STARTS) & F.isnotnull("writer"))
        .select(
            "run_id",
            "table_name",
            F.col("writer.run_id").alias("writer_run_id"),
            reason,
            "last_good_at",
        )
        .filter("reason IS NOT NULL")
    )


def undeclared_dependencies(
    job_files: DataFrame, scripts: DataFrame, flow_edges: DataFrame
) -> DataFrame:
    """Find current SQL jobs that read a table without a direct or transitive dependency on another job that writes it.

    The ``reason`` is ``other_flow`` if the writer is in another flow, ``reversed`` if the writer depends on the reader,
    and ``unordered`` otherwise.
    """
    jobs = materialize(_current_table_access(job_files, scripts))
    readers = jobs.select(*JOB_KEY_COLUMNS, F.explode("reads").alias("table_name"))
    writers = jobs.select(
        *JOB_KEY_COLUMNS, F.explode("writes").alias("table_name")
    ).toDF(*_WRITER_COLUMNS, "table_name")
    pairs = fan_out_join(readers, writers, ["table_name"]).filter(
        F.array(*JOB_KEY_COLUMNS) != F.array(*_WRITER_COLUMNS)
    )
    pairs = materialize(pairs.select(*JOB_KEY_COLUMNS, "table_name", *_WRITER_COLUMNS))

    is_same_flow = F.array(*FLOW_KEY_COLUMNS) == F.array(
        *_WRITER_COLUMNS[: len(FLOW_KEY_COLUMNS)]
    )
    start_nodes = pairs.filter(is_same_flow).select(
        *FLOW_KEY_COLUMNS, F.explode(F.array("job_id", "writer_job_id")).alias("src")
    )
    edges = flow_edges.filter("depends_on IS NOT NULL").selectExpr(
        *FLOW_KEY_COLUMNS, "job_id AS src", "depends_on AS dst"
    )
    transitive_deps = reachable_from(start_nodes, edges, FLOW_KEY_COLUMNS)
    reader_deps = transitive_deps.selectExpr(
        *FLOW_KEY_COLUMNS, "src AS job_id", "dst AS writer_job_id"
    )
    writer_deps = transitive_deps.selectExpr(
        *FLOW_KEY_COLUMNS,
        "dst AS job_id",
        "src AS writer_job_id",
        "'reversed' AS reason",
    )
    misordered = (
        pairs.filter(is_same_flow)
        .join(reader_deps, reader_deps.columns, "anti")
        .join(writer_deps, reader_deps.columns, "left")
        .fillna("unordered", "reason")
    )
    return (
        pairs.filter(~is_same_flow)
        .withColumn("reason", F.lit("other_flow"))
        .unionByName(misordered)
    )


def _current_table_access(job_files: DataFrame, scripts: DataFrame) -> DataFrame:
    """Return the tables that each SQL job ``reads`` and ``writes``, based on its latest job file and script version."""
    latest = F.max(F.struct("uploaded_at", "file_id", "body")).alias("latest")
    latest_files = materialize(
        job_files.groupBy(*JOB_KEY_COLUMNS)
        .agg(latest)
        .select(*JOB_KEY_COLUMNS, "latest.file_id", "latest.body")
    )
    sql_jobs = (
        parse_file_properties(latest_files)
        .groupBy("file_id")
        .agg(*[property_value(key).alias(key) for key in ("type", "query", "script")])
        .filter("type = 'sql'")
        .join(latest_files.drop("body"), "file_id")
        .select(
            *JOB_KEY_COLUMNS,
            F.array("project", "script").alias("script"),
            table_access(null_if_empty("query")).alias("inline"),
        )
    )
    script_access = current_scripts(scripts).select(
        F.array("project", "script_path").alias("script"),
        table_access("body").alias("scripted"),
    )
    access = F.coalesce("inline", "scripted")
    return optional_lookup(
        sql_jobs, script_access, "script", spread_by="job_id"
    ).select(
        *JOB_KEY_COLUMNS,
        access["reads"].alias("reads"),
        access["writes"].alias("writes"),
    )
