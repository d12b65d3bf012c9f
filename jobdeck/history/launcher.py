"""Reports on Spark runs derived from launcher callbacks.

Callbacks may be duplicated, late or out of order, so these reports order events by ``seq`` and deduplicate them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.times import truncate_to_day, interval, duration_seconds_or_zero
from jobdeck.operators.ordered import max_agg, min_agg, running, count_agg
from jobdeck.operators.skew import spread_join
from jobdeck.sources.scratch import materialize

LATE_ARRIVAL_THRESHOLD = "10 MINUTES"


def launcher_status(events: DataFrame) -> DataFrame:
    """Return the first ``app_id`` and first ``terminal_state`` reported for each run, or null where there is none.

    ``events`` may be a streaming DataFrame, but Spark then keeps state for every run; ``streaming.runs`` avoids that.
    """
    return events.groupBy("run_id").agg(
        F.min(callbacks.app_id_struct())["app_id"].alias("app_id"),
        F.min(callbacks.terminal_state_struct())["state"].alias("terminal_state"),
    )


def get_launched_apps(events: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``app_id`` of each run that launched an application."""
    return launcher_status(events.filter(callbacks.has_app_id())).select(
        "run_id", "app_id"
    )


def app_id_drift(events: DataFrame) -> DataFrame:
    """Return info callbacks whose application ID differs from the run's first, which is the one the scheduler keeps."""
    app_id_events = events.filter(callbacks.has_app_id())
    runs_with_drift = (
        app_id_events.groupBy("run_id")
        .agg(
            F.min_by("app_id", "seq").alias("first_app_id"),
            (F.min("app_id") != F.max("app_id")).alias("drifts"),
        )
        .filter("drifts")
    )
    return (
        spread_join(
            app_id_events, runs_with_drift, ["run_id"], "inner", spread_by="seq"
        )
        .filter("app_id != first_app_id")
        .select("run_id", "seq", "first_app_id", "app_id")
        .distinct()
    )


def state_durations(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return per-cluster counts of each launcher state transition and the time spent in its source state.

    Events after a run's first terminal state are ignored. Negative durations from a clock rollback are clamped to 0.
    """
    state_changes = materialize(
        events.filter(callbacks.is_state_change())
        .select("run_id", "seq", "state", "ts")
        .distinct()
    )
    preceding_aggs = {
        "previous": max_agg(F.struct("seq", "state", "ts")),
        "endings_before": count_agg(F.col("state").isin(*callbacks.TERMINAL_STATES)),
    }
    transitions_by_run = (
        running(state_changes, ["run_id"], ["seq"], before=preceding_aggs)
        .filter("previous IS NOT NULL AND endings_before = 0")
        .withColumn("stay", duration_seconds_or_zero("previous.ts", "ts"))
        .groupBy(
            "run_id",
            F.col("previous.state").alias("state"),
            F.col("state").alias("next_state"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.sum("stay").alias("total"),
            F.max("stay").alias("longest"),
        )
    )
    return (
        transitions_by_run.join(runs.select("run_id", "cluster_id"), "run_id", "left")
        .groupBy("cluster_id", "state", "next_state")
        .agg(
            F.sum("transitions").alias("transition_count"),
            F.count("*").alias("run_count"),
            F.sum("total").cast("double").alias("total_seconds"),
            F.max("longest").cast("double").alias("max_seconds"),
        )
    )


def event_feed_audit(events: DataFrame) -> DataFrame:
    """Count callbacks per arrival day that were duplicated, late, out of order or preceded by a gap in ``seq``."""
    sequenced_events = running(
        materialize(
            events.groupBy("run_id", "seq", "ts", "received_at").agg(
                F.count("*").alias("copies")
            )
        ),
        ["run_id"],
        ["seq"],
        before={"previous_seq": max_agg("seq")},
        after={"successor_received_at": min_agg("received_at")},
    )
    is_after_gap = (F.col("seq") > 1) & ~F.col("seq").eqNullSafe(
        F.col("previous_seq") + 1
    )
    return sequenced_events.groupBy(
        truncate_to_day("received_at").alias("arrival_day")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("event_count"),
        F.count_if(
            F.col("received_at") > F.col("ts") + interval(LATE_ARRIVAL_THRESHOLD)
        ).alias("late_count"),
        F.count_if(F.col("successor_received_at") < F.col("received_at")).alias(
            "overtaken_count"
        ),
        F.count_if(is_after_gap).alias("after_gap_count"),
    )
