"""Streaming tables for Spark run status, run outcomes and archived callbacks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.reports import success
from jobdeck.history.reports import parse_fetches, report_ordering_struct
from jobdeck.maintenance.run_history import event_archive
from jobdeck.operators.skew import spread_join
from jobdeck.session import run_concurrently
from jobdeck.sources.incremental import MergeTable, bucket_by_app, bucket_by_run
from jobdeck.sources.scratch import materialize
from jobdeck.streaming.live_table import LiveTable

_STATUS_SCHEMA = "run_id BIGINT, application STRUCT<seq BIGINT, app_id STRING>, ending STRUCT<seq BIGINT, state STRING>"
# An application has one row for its report, and one for each run that references it.
_APPLICATIONS_SCHEMA = (
    "app_id STRING, run_id BIGINT, report STRUCT<fetch_no BIGINT, final_status STRING>"
)
_OUTCOMES_SCHEMA = "run_id BIGINT, terminal_state STRING, app_id STRING, final_status STRING, success BOOLEAN, revision BIGINT"


class RunStatus(LiveTable):
    """Each run's first application id and first terminal state. Late events with a lower ``seq`` override them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._status = MergeTable(
            spark,
            f"{folder}/run_status",
            _STATUS_SCHEMA,
            _get_earliest_markers,
            bucket_by_run(),
        )

    def select(self, events: DataFrame) -> DataFrame:
        marker_cols = [
            callbacks.app_id_struct().alias("application"),
            callbacks.terminal_state_struct().alias("ending"),
        ]
        return events.select("run_id", *marker_cols)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._status.merge(rows, batch_id)

    def read(self, runs: DataFrame | None = None) -> DataFrame:
        """Return the status of all runs, or only those whose ``run_id`` is in ``runs``."""
        status = (
            self._status.read() if runs is None else self._status.lookup(runs, "run_id")
        )
        return status.select(
            "run_id",
            "application.app_id",
            F.col("ending.state").alias("terminal_state"),
        )


class RunVerdicts(LiveTable):
    """The outcome of each ended run, recomputed whenever a related callback or report arrives, in either order."""

    feeds = ("launcher_events", "app_reports_raw")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._status = RunStatus(spark, folder)
        self._applications = MergeTable(
            spark,
            f"{folder}/applications",
            _APPLICATIONS_SCHEMA,
            _get_latest_reports,
            bucket_by_app(),
        )
        self._verdicts = MergeTable(
            spark,
            f"{folder}/verdicts",
            _OUTCOMES_SCHEMA,
            latest_revision,
            bucket_by_run(),
        )

    def select(self, events: DataFrame, raw_reports: DataFrame) -> DataFrame:
        reports = parse_fetches(raw_reports).filter("NOT is_malformed")
        status_updates = self._status.select(
            events.filter(callbacks.has_app_id() | callbacks.is_terminal_event())
        )
        return status_updates.withColumn(
            "app_id", F.col("application.app_id")
        ).unionByName(
            reports.select(
                "app_id", report_ordering_struct("final_status").alias("report")
            ),
            allowMissingColumns=True,
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        rows = materialize(rows)
        status_updates = rows.filter("run_id IS NOT NULL")
        reports = rows.filter("run_id IS NULL")
        run_concurrently(
            self.spark,
            partial(self._status.apply, status_updates, batch_id),
            partial(
                self._applications.merge, rows.filter("app_id IS NOT NULL"), batch_id
            ),
        )

        reported_runs = self._applications.lookup(reports, "app_id").filter(
            "run_id IS NOT NULL"
        )
        affected_runs = self._status.read(
            status_updates.select("run_id").union(reported_runs.select("run_id"))
        )
        ended_runs = materialize(affected_runs.filter("terminal_state IS NOT NULL"))
        latest_reports = self._applications.lookup(ended_runs, "app_id").filter(
            "run_id IS NULL"
        )
        outcomes = spread_join(
            ended_runs,
            latest_reports.select("app_id", "report.final_status"),
            ["app_id"],
            "left",
            "run_id",
        )
        self._verdicts.merge(
            outcomes.withColumns({"success": success(), "revision": F.lit(batch_id)}),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().drop("revision")


class CallbackArchive(LiveTable):
    """A day-partitioned archive of the at-least-once callback stream, deduplicated to one row per event."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._archive = event_archive(spark, f"{folder}/events")

    def select(self, events: DataFrame) -> DataFrame:
        return events

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self._archive.add(rows, batch_id)

    def read(self) -> DataFrame:
        return self._archive.read().select(
            "run_id", "seq", "event_day", "ts", "kind", "state", "app_id", "received_at"
        )


def latest_revision(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision`` for each run."""
    return (
        rows.groupBy("run_id")
        .agg(F.max_by(F.struct(*rows.columns), "revision").alias("row"))
        .select("row.*")
    )


def _get_earliest_markers(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id").agg(
        *[F.min(column).alias(column) for column in ("application", "ending")]
    )


def _get_latest_reports(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_id", "run_id").agg(F.max("report").alias("report"))
