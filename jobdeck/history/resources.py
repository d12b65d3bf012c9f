"""Resource usage and attribution reports, based on the clusters' application accounting records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.runs import (
    JOB_KEY_COLUMNS,
    LABEL_PREFIX,
    RUN_ORDER_COLUMNS,
    cluster_label,
    is_spark_run,
    is_sql_run,
)
from jobdeck.functions.times import (
    truncate_to_hour,
    interval,
    seconds_between,
    truncate_to_week,
)
from jobdeck.functions.values import parse_memory_bytes
from jobdeck.history.launcher import get_launched_apps
from jobdeck.operators.intervals import find_covering_intervals
from jobdeck.operators.ordered import min_agg, running, total
from jobdeck.operators.skew import optional_lookup
from jobdeck.sources.scratch import materialize

SHUTDOWN_GRACE_SECONDS = 60
EXECUTOR_MEMORY_KEY = "sparkconf.executor-memory"


def run_label(runs: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Return the label used as each run's application name in cluster records."""
    return runs.select("run_id", cluster_label(prefix).alias("label"))


def sql_run_cluster_apps(runs: DataFrame, apps: DataFrame) -> DataFrame:
    """Match applications to the SQL runs with the same label and cluster that were active at submission time.

    Sibling jobs share a label, so there may be several candidates; the one that started last is chosen.
    """
    submissions = (
        apps.filter(F.col("app_name").startswith(f"{LABEL_PREFIX}_"))
        .select(
            F.struct(
                "app_id", seconds_between("submitted_at", "started_at").alias("queued")
            ).alias("point_id"),
            F.col("app_name").alias("label"),
            "cluster_id",
            F.col("submitted_at").alias("at"),
        )
        .distinct()
    )
    run_intervals = runs.filter(is_sql_run()).select(
        F.col("run_id").alias("interval_id"),
        cluster_label().alias("label"),
        "cluster_id",
        F.col("started_at").alias("start"),
        F.col("ended_at").alias("end"),
    )
    return find_covering_intervals(
        materialize(submissions), run_intervals, ["label", "cluster_id"]
    ).select(
        "point_id.app_id",
        F.col("interval_id").alias("run_id"),
        F.col("interval_count").alias("candidate_count"),
        F.col("point_id.queued").cast("double").alias("queue_seconds"),
    )


def abandoned_apps(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Find applications still running over a minute after their launcher failed, was killed or lost contact."""
    first_terminal_event = F.min(callbacks.terminal_state_ts_struct())
    run_apps = materialize(
        events.groupBy("run_id", "app_id").agg(first_terminal_event.alias("ending"))
    )
    terminal_events = run_apps.groupBy("run_id").agg(F.min("ending").alias("ending"))
    aborted_runs = terminal_events.filter(F.col("ending.state") != callbacks.FINISHED)
    overrun = seconds_between("ending.ts", "finished_at")
    return (
        run_apps.filter("app_id != ''")
        .select("run_id", "app_id")
        .transform(optional_lookup, aborted_runs, "run_id")
        .filter("ending IS NOT NULL")
        .join(apps.select("app_id", "cluster_id", "finished_at").distinct(), "app_id")
        .filter(F.col("finished_at").isNull() | (overrun > SHUTDOWN_GRACE_SECONDS))
        .select(
            "run_id",
            "app_id",
            "cluster_id",
            F.col("ending.state").alias("terminal_state"),
            overrun.cast("double").alias("overrun_seconds"),
        )
    )


def project_chargeback(
    apps: DataFrame, runs: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate weekly resource usage per cluster and project, including the portion used by retries.

    Each application is attributed once: to a run that reported its id, falling back to a SQL run with a matching
    label. Applications with neither match are left unattributed.
    """
    owner = F.min(F.struct("run_id", "project", "attempt"))
    run_apps = events.filter("app_id IS NOT NULL").select("run_id", "app_id").distinct()
    owners_by_id = (
        run_apps.join(runs, "run_id").groupBy("app_id").agg(owner.alias("id_payer"))
    )
    owners_by_label = (
        runs.filter(is_sql_run())
        .groupBy(F.array("cluster_id", cluster_label()).alias("cluster_name"))
        .agg(owner.alias("label_payer"))
    )
    usage = apps.select(
        "app_id",
        "cluster_id",
        "app_name",
        truncate_to_week("submitted_at").alias("week_start"),
        F.zeroifnull("vcore_seconds").alias("vcores"),
        F.zeroifnull("mb_seconds").alias("megabytes"),
    ).dropDuplicates(["app_id"])
    needs_label_lookup = F.col("id_payer").isNull() & F.col("app_name").startswith(
        f"{LABEL_PREFIX}_"
    )
    attributed_usage = (
        usage.join(owners_by_id, "app_id", "left")
        .withColumn(
            "cluster_name",
            F.when(needs_label_lookup, F.array("cluster_id", "app_name")),
        )
        .transform(optional_lookup, owners_by_label, "cluster_name", spread_by="app_id")
        .withColumn("payer", F.coalesce("id_payer", "label_payer"))
    )
    matched_by = (
        F.when(F.isnotnull("id_payer"), "app_id")
        .when(F.isnotnull("label_payer"), "label")
        .otherwise("none")
    )
    cluster_week_window = Window.partitionBy("week_start", "cluster_id")
    return (
        attributed_usage.groupBy(
            "week_start", "cluster_id", matched_by.alias("matched_by"), "payer.project"
        )
        .agg(
            F.count("*").alias("app_count"),
            F.sum("vcores").alias("vcore_seconds"),
            F.sum("megabytes").alias("mb_seconds"),
            F.sum(
                F.when(F.col("payer.attempt") > 0, F.col("vcores")).otherwise(0)
            ).alias("retry_vcore_seconds"),
        )
        .withColumn(
            "vcore_share",
            F.try_divide(
                "vcore_seconds", F.sum("vcore_seconds").over(cluster_week_window)
            ),
        )
    )


def cluster_concurrency(apps: DataFrame) -> DataFrame:
    """Compute the application count, peak concurrency and total running time per cluster and hour.

    A sweep line over start and finish events splits each cluster's timeline into segments of constant load. Segments
    do not overlap, so exploding them by hour adds only one row per hour, regardless of application duration.
    """
    now = apps.select(F.max("submitted_at")).scalar()
    endpoints = F.stack(
        F.lit(2), "started_at", F.lit(1), "finished_at", F.lit(-1)
    ).alias("at", "change")
    load_deltas = materialize(
        apps.select(
            "app_id",
            "cluster_id",
            "started_at",
            F.coalesce("finished_at", now).alias("finished_at"),
        )
        .filter("started_at < finished_at")
        .distinct()
        .select("cluster_id", endpoints)
        .groupBy("cluster_id", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    segments = (
        running(
            load_deltas,
            ["cluster_id"],
            ["at"],
            before={"load": total("change")},
            after={"until": min_agg("at")},
        )
        .withColumn("load", F.col("load") + F.col("change"))
        .filter("load > 0")
    )
    hour = interval("1 HOUR")
    hour_start = F.col("hour_start")
    hours = F.sequence(
        truncate_to_hour("at"), F.col("until") - interval("1 MICROSECOND"), hour
    )
    seconds_in_hour = seconds_between(
        F.greatest("at", hour_start), F.least("until", hour_start + hour)
    )
    app_count_increment = F.when(F.col("at") <= hour_start, F.col("load")).otherwise(
        F.col("starts")
    )
    return (
        segments.withColumn("hour_start", F.explode(hours))
        .groupBy("cluster_id", "hour_start")
        .agg(
            F.sum(app_count_increment).alias("app_count"),
            F.max("load").alias("peak_apps"),
            F.sum(F.col("load") * seconds_in_hour).cast("double").alias("busy_seconds"),
        )
    )


def executor_memory_sizing(
    runs: DataFrame, props: DataFrame, events: DataFrame, apps: DataFrame
) -> DataFrame:
    """Compare the latest memory request with exact p95 peak usage for Spark jobs with at least five measured runs."""
    memory_requests = (
        props.filter(
            (F.col("prop_key") == EXECUTOR_MEMORY_KEY)
            & F.col("prop_value").rlike(r"\A[0-9]{1,9}[MGmg]\z")
        )
        .select(
            "run_id",
            F.shiftright(parse_memory_bytes("prop_value"), 20).alias("requested_mb"),
        )
        .dropDuplicates(["run_id"])
    )
    memory_peaks = (
        apps.filter("peak_mb IS NOT NULL").select("app_id", "peak_mb").distinct()
    )
    histogram = materialize(
        runs.filter(is_spark_run())
        .join(memory_requests, "run_id")
        .join(get_launched_apps(events), "run_id")
        .select(*JOB_KEY_COLUMNS, *RUN_ORDER_COLUMNS, "requested_mb", "app_id")
        .transform(optional_lookup, memory_peaks, "app_id")
        .filter("peak_mb IS NOT NULL")
        .groupBy(*JOB_KEY_COLUMNS, "peak_mb")
        .agg(
            F.count("*").alias("runs"),
            F.max(F.struct(*RUN_ORDER_COLUMNS, "requested_mb")).alias("latest"),
        )
    )
    ranked = running(
        histogram,
        JOB_KEY_COLUMNS,
        ["peak_mb"],
        before={"below": total("runs")},
        after={"above": total("runs")},
    )
    cumulative_count = F.col("below") + F.col("runs")
    reaches_p95 = cumulative_count * 100 >= (cumulative_count + F.col("above")) * 95
    peak = F.col("p95_peak_mb").cast("bigint")
    requested = F.col("requested_mb")
    recommendation = (
        F.when(peak * 10 >= requested * 9, "raise")
        .when(peak * 2 <= requested, "lower")
        .otherwise("keep")
    )
    return (
        ranked.groupBy(*JOB_KEY_COLUMNS)
        .agg(
            F.sum("runs").alias("run_count"),
            F.max("latest")["requested_mb"].alias("requested_mb"),
            F.min(F.when(reaches_p95, F.col("peak_mb"))).alias("p95_peak_mb"),
        )
        .filter("run_count >= 5")
        .withColumn("advice", recommendation)
    )
