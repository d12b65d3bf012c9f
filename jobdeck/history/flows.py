"""Flow dependency analysis: job levels, downstream failure impact and execution critical paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.runs import FLOW_KEY_COLUMNS, JOB_KEY_COLUMNS
from jobdeck.functions.times import seconds_between
from jobdeck.operators.graphs import dependency_profile, follow_links, reachable_from
from jobdeck.operators.ordered import max_agg, running
from jobdeck.operators.skew import fan_out_join, spread_join
from jobdeck.sources.scratch import materialize


def flow_levels(flow_edges: DataFrame) -> DataFrame:
    """Return each job's topological level in its flow, or why it cannot start: a ``cycle`` or ``missing`` dependency."""
    jobs = flow_edges.select(
        *FLOW_KEY_COLUMNS, F.col("job_id").alias("node")
    ).distinct()
    dependencies = _get_dependency_edges(flow_edges, src="job_id", dst="depends_on")
    return dependency_profile(jobs, dependencies, FLOW_KEY_COLUMNS).select(
        *FLOW_KEY_COLUMNS,
        F.col("node").alias("job_id"),
        F.when(F.col("loops"), "cycle")
        .when(F.col("dangles"), "missing")
        .otherwise("ok")
        .alias("status"),
        F.col("depth").alias("level"),
        F.col("reach_count").alias("upstream_count"),
    )


def failure_impact(outcomes: DataFrame, flow_edges: DataFrame) -> DataFrame:
    """For each job whose last attempt failed, count its downstream jobs and how many of them never ran."""
    outcomes = materialize(
        outcomes.select("run_id", "exec_id", "attempt", "failed", *JOB_KEY_COLUMNS)
    )
    last_attempts = outcomes.groupBy("exec_id", "job_id").agg(
        F.max("attempt").alias("attempt")
    )
    failures = materialize(
        outcomes.filter("failed").join(
            last_attempts, ["exec_id", "job_id", "attempt"], "semi"
        )
    )
    failed_flows = failures.select(FLOW_KEY_COLUMNS).distinct()
    edges = spread_join(
        _get_dependency_edges(flow_edges, src="depends_on", dst="job_id"),
        failed_flows,
        FLOW_KEY_COLUMNS,
        "inner",
        "dst",
    )
    descendants = reachable_from(
        failures.withColumnRenamed("job_id", "src"), edges, FLOW_KEY_COLUMNS
    )
    started_jobs = last_attempts.select(
        "exec_id", F.col("job_id").alias("dst"), F.lit(True).alias("started")
    )
    affected_jobs = fan_out_join(
        failures, descendants.withColumnRenamed("src", "job_id"), JOB_KEY_COLUMNS
    )
    # Many failures in one execution can share a downstream job, which skews the join key.
    downstream = materialize(affected_jobs.select("run_id", "exec_id", "dst", "hops"))
    impact = (
        spread_join(
            downstream, started_jobs, ["exec_id", "dst"], "left", spread_by="run_id"
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("descendant_count"),
            F.count_if(F.isnull("started")).alias("blocked_count"),
            F.max("hops").alias("max_hops"),
        )
    )
    return failures.select("run_id", "exec_id").join(impact, "run_id", "left").fillna(0)


def execution_critical_path(runs: DataFrame, flow_edges: DataFrame) -> DataFrame:
    """Return the critical path of each finished execution, with the duration and wait time of each run on it.

    The path is traced backward from the run that ended last. A run's predecessor is the last to end among the
    earlier runs of the same job and of its direct dependencies.
    """
    finished_executions = (
        runs.groupBy("exec_id")
        .agg(
            F.every(F.isnotnull("ended_at")).alias("finished"),
            F.max(F.struct("ended_at", "run_id"))["run_id"].alias("last_run_id"),
        )
        .filter("finished")
    )
    execution_runs = spread_join(
        runs, finished_executions, ["exec_id"], "inner", spread_by="run_id"
    )
    linked_runs = materialize(
        execution_runs.join(
            _find_predecessors(runs, flow_edges), "run_id", "left"
        ).select(
            "exec_id",
            "job_id",
            F.col("run_id").alias("node"),
            F.col("predecessor.run_id").alias("link"),
            (F.col("run_id") == F.col("last_run_id")).alias("is_origin"),
            seconds_between("started_at", "ended_at")
            .cast("double")
            .alias("run_seconds"),
            seconds_between("predecessor.ended_at", "started_at")
            .cast("double")
            .alias("wait_seconds"),
        )
    )
    return linked_runs.join(follow_links(linked_runs), "node").select(
        "exec_id",
        "step",
        F.col("node").alias("run_id"),
        "job_id",
        "run_seconds",
        "wait_seconds",
    )


def _find_predecessors(runs: DataFrame, flow_edges: DataFrame) -> DataFrame:
    """For each run, find the last to end among the runs of its job and direct dependencies that started before it."""
    run_cols = ["exec_id", "started_at", "run_id"]
    same_job_lookups = runs.select(*run_cols, "job_id")
    dependencies = flow_edges.filter("depends_on != job_id").distinct()
    upstream_lookups = spread_join(
        runs, dependencies, JOB_KEY_COLUMNS, "inner", spread_by="run_id"
    ).select(*run_cols, "depends_on")
    candidates = runs.select(
        *run_cols, "job_id", F.struct("ended_at", "run_id").alias("answer")
    )
    timelines = same_job_lookups.union(upstream_lookups).unionByName(
        candidates, allowMissingColumns=True
    )
    with_latest_candidate = running(
        materialize(timelines.withColumn("is_answer", F.isnotnull("answer"))),
        ["exec_id", "job_id"],
        ["started_at", "is_answer", "run_id"],
        before={"candidate": max_agg("answer")},
    )
    return (
        with_latest_candidate.filter("NOT is_answer")
        .groupBy("run_id")
        .agg(F.max("candidate").alias("predecessor"))
    )


def _get_dependency_edges(flow_edges: DataFrame, src: str, dst: str) -> DataFrame:
    return flow_edges.filter("depends_on IS NOT NULL").select(
        *FLOW_KEY_COLUMNS, F.col(src).alias("src"), F.col(dst).alias("dst")
    )
