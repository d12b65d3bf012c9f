"""Incrementally update a day-partitioned history of Spark runs from launcher events."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.runs import is_spark_run
from jobdeck.functions.times import truncate_to_day
from jobdeck.operators.skew import semi_join
from jobdeck.session import run_concurrently
from jobdeck.sources.incremental import (
    Archive,
    MergeTable,
    QuarantineTable,
    bucket_by_run,
)
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import SCHEMAS

_HISTORY_SCHEMA = """
    run_id BIGINT, project STRING, event_count BIGINT,
    latest STRUCT<seq BIGINT, state STRING>,
    application STRUCT<seq BIGINT, app_id STRING>,
    ending STRUCT<seq BIGINT, state STRING, ts TIMESTAMP_NTZ>,
    run_day DATE"""


def event_archive(spark: SparkSession, path: str) -> Archive:
    """Return the archive of deduplicated launcher events, partitioned by event date."""
    return Archive(
        spark, path, SCHEMAS["launcher_events"], ["run_id", "seq"], time="ts"
    )


class RunHistory:
    """Manage the ``history`` table, its ``events`` archive and the ``unmatched_events`` quarantine table.

    ``runs_by_id`` holds the same rows bucketed for lookup by run id, plus runs seen only in events so far. It is
    published last, so a batch interrupted before then is recomputed with the same result.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._history = MergeTable(
            spark, f"{base_dir}/history", _HISTORY_SCHEMA, _combine
        )
        self._by_id = MergeTable(
            spark, f"{base_dir}/runs_by_id", _HISTORY_SCHEMA, _combine, bucket_by_run()
        )
        self._events = event_archive(spark, f"{base_dir}/events")
        self._unmatched = QuarantineTable(
            spark, f"{base_dir}/unmatched_events", SCHEMAS["launcher_events"]
        )

    def add_runs(self, runs: DataFrame) -> None:
        """Insert a history row for each new Spark run, including any events that arrived before it."""
        spark_runs = runs.filter(is_spark_run()).select(
            "run_id", "project", truncate_to_day("started_at").alias("run_day")
        )
        existing = (
            self._by_id.lookup(spark_runs, "run_id")
            .drop("project")
            .withColumnRenamed("run_day", "known_day")
        )
        new_runs = materialize(
            spark_runs.join(existing, "run_id", "left").filter("known_day IS NULL")
        )
        self._store(new_runs)

    def merge_events(self, events: DataFrame) -> None:
        """Merge events that are not yet archived, rewriting only the partitions for their runs' start dates."""
        batch_id = self._by_id.next_batch()
        new_events = self._events.add(events, batch_id)
        existing_and_new = self._by_id.lookup(new_events, "run_id").unionByName(
            _to_history_rows(new_events), allowMissingColumns=True
        )
        updated_runs = materialize(_combine(existing_and_new, counts=F.sum))

        def quarantine_unmatched_events() -> None:
            unmatched_runs = updated_runs.filter("run_day IS NULL")
            if not unmatched_runs.isEmpty():
                self._unmatched.put(
                    semi_join(new_events, unmatched_runs, "run_id"), batch_id
                )

        self._store(updated_runs, quarantine_unmatched_events, batch=batch_id)

    def read(self) -> DataFrame:
        return self._history.read().select(
            "run_id",
            "run_day",
            "project",
            "event_count",
            F.col("latest.state").alias("last_state"),
            "application.app_id",
            F.col("ending.state").alias("terminal_state"),
            F.col("ending.ts").alias("terminal_at"),
        )

    def unmatched_events(self) -> DataFrame:
        """Return the events that do not yet match any known Spark run."""
        return self._unmatched.read().join(self._history.read(), "run_id", "anti")

    def _store(
        self,
        rows: DataFrame,
        *other_writes: Callable[[], None],
        batch: int | None = None,
    ) -> None:
        merge_history = partial(self._history.merge, rows.filter("run_day IS NOT NULL"))
        publish, *_ = run_concurrently(
            self._spark,
            partial(self._by_id.stage, rows, batch),
            merge_history,
            *other_writes,
        )
        publish()


def _to_history_rows(events: DataFrame) -> DataFrame:
    """Convert each event to a partial history row with an event count of one."""
    return events.select(
        "run_id",
        F.lit(1).alias("event_count"),
        callbacks.state_change_struct().alias("latest"),
        callbacks.app_id_struct().alias("application"),
        callbacks.terminal_state_ts_struct().alias("ending"),
    )


def _combine(rows: DataFrame, counts: Callable[[str], Column] = F.max) -> DataFrame:
    """Aggregate to one row per run. By default, treat rows as versions of one record and keep the most complete."""
    return rows.groupBy("run_id").agg(
        F.zeroifnull(counts("event_count")).alias("event_count"),
        *[F.max(name).alias(name) for name in ("project", "run_day", "latest")],
        *[F.min(name).alias(name) for name in ("application", "ending")],
    )
