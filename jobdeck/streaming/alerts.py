"""Streaming alerts for failure spikes, overdue runs and bursts of logged errors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobdeck.functions import callbacks
from jobdeck.functions.log_lines import parse_header_level, parse_header_timestamp
from jobdeck.functions.times import truncate_to_day, truncate_to_minutes, interval
from jobdeck.operators.skew import semi_join
from jobdeck.session import run_concurrently
from jobdeck.sources import files
from jobdeck.sources.incremental import Archive, MergeTable, bucket_by_run
from jobdeck.sources.scratch import materialize
from jobdeck.sources.tables import read_table
from jobdeck.streaming.live_table import LiveTable
from jobdeck.streaming.runs import latest_revision

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
MIN_ALERT_FAILURES = 3
MIN_ALERT_RATE = 0.5
RUN_TIMEOUT = "1 HOUR"
BURST_GAP_MINUTES = 1
MIN_BURST_LINES = 5

_TERMINAL_EVENTS_SCHEMA = "run_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, state STRING"
_WINDOWS_SCHEMA = "cluster_id STRING, window_start TIMESTAMP_NTZ, ending_count BIGINT, failure_count BIGINT, window_day DATE"
_SPANS_SCHEMA = "run_id BIGINT, deadline TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ"
_PENDING_SCHEMA = "run_id BIGINT, deadline TIMESTAMP_NTZ, due_day DATE"
_OVERDUE_SCHEMA = "run_id BIGINT, deadline TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, status STRING, revision BIGINT"
_LOG_LINES_SCHEMA = (
    "run_id BIGINT, line_no BIGINT, logged_at TIMESTAMP_NTZ, level STRING"
)
_BURSTS_SCHEMA = "run_id BIGINT, began_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, line_count BIGINT, error_count BIGINT"


class FailureAlerts(LiveTable):
    """Terminal event and failure counts per cluster over a one-hour sliding window.

    The ``runs`` table in ``data_dir`` maps runs to clusters. Each batch reads only its own ``run_id`` range from it.
    """

    def __init__(self, spark: SparkSession, folder: str, data_dir: str):
        super().__init__(spark, folder)
        self._data_dir = data_dir
        self._endings = Archive(
            spark,
            f"{folder}/endings",
            _TERMINAL_EVENTS_SCHEMA,
            ["run_id", "seq"],
            time="ts",
        )
        self._windows = MergeTable(
            spark, f"{folder}/failure_windows", _WINDOWS_SCHEMA, _sum_window_counts
        )

    def select(self, events: DataFrame) -> DataFrame:
        return events.filter(callbacks.is_terminal_event()).select(
            "run_id", "seq", "ts", "state"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        latest_start = truncate_to_minutes("ts", SLIDE_MINUTES)
        window_starts = [
            latest_start - interval(f"{minutes} MINUTES")
            for minutes in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
        ]
        new_events = self._endings.add(rows, batch_id)
        in_range = F.col("run_id").between(
            *new_events.agg(F.min("run_id"), F.max("run_id")).first()
        )
        runs = read_table(self.spark, self._data_dir, "runs").filter(in_range)
        counts = (
            new_events.join(semi_join(runs, new_events, "run_id"), "run_id", "left")
            .select(
                "cluster_id",
                F.explode(F.array(*window_starts)).alias("window_start"),
                F.lit(1).alias("ending_count"),
                (F.col("state") != callbacks.FINISHED)
                .cast("int")
                .alias("failure_count"),
            )
            .withColumn("window_day", truncate_to_day("window_start"))
        )
        self._windows.merge(materialize(_sum_window_counts(counts)), batch_id)

    def read(self) -> DataFrame:
        rate = F.col("failure_count") / F.col("ending_count")
        should_alert = (F.col("failure_count") >= MIN_ALERT_FAILURES) & (
            rate >= MIN_ALERT_RATE
        )
        return (
            self._windows.read()
            .drop("window_day")
            .withColumns({"failure_rate": rate, "alert": should_alert})
        )


class OverdueRuns(LiveTable):
    """Runs that did not end within an hour of their first callback.

    The event-time clock is the maximum callback timestamp across all runs, so a run that stops sending callbacks
    still becomes overdue. A late callback showing that the run met its deadline retracts the alert. Pending runs are
    also stored partitioned by deadline date, so a batch finds expired deadlines without scanning older partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._spans = MergeTable(
            spark,
            f"{folder}/run_spans",
            _SPANS_SCHEMA,
            _earliest_times,
            bucket_by_run(),
        )
        self._waiting = MergeTable(
            spark, f"{folder}/waiting", _PENDING_SCHEMA, _earliest_deadline
        )
        self._alerts = MergeTable(
            spark,
            f"{folder}/alerts",
            _OVERDUE_SCHEMA,
            latest_revision,
            bucket_by_run(),
            F.isnotnull("status"),
        )

    def select(self, events: DataFrame) -> DataFrame:
        return events.select(
            "run_id",
            (F.col("ts") + interval(RUN_TIMEOUT)).alias("deadline"),
            F.when(callbacks.is_terminal_event(), F.col("ts")).alias("ended_at"),
            "ts",
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        previous_clock, clock = (
            F.lit(ts).cast("timestamp_ntz")
            for ts in self._advance_clock(rows, batch_id)
        )
        deadline = F.col("deadline")
        ended_at = F.col("ended_at")
        not_yet_due = rows.filter(deadline >= clock).withColumn(
            "due_day", truncate_to_day(deadline)
        )
        run_concurrently(
            self.spark,
            partial(self._spans.merge, rows, batch_id),
            partial(self._waiting.merge, not_yet_due, batch_id),
        )

        # Prune partitions: previously pending runs have deadlines within RUN_TIMEOUT of the previous clock.
        day_range = [
            truncate_to_day(ts).cast("string")
            for ts in (previous_clock, previous_clock + interval(RUN_TIMEOUT))
        ]
        pending = self._waiting.read(
            self.spark.sql("VALUES 0").select(day_range).first()
        )
        newly_due = pending.filter((deadline >= previous_clock) & (deadline < clock))
        spans = self._spans.lookup(
            rows.select("run_id").union(newly_due.select("run_id")), "run_id"
        )
        status = F.when(
            deadline < clock,
            F.when(ended_at.isNull(), "open").when(ended_at > deadline, "ended_late"),
        )
        self._alerts.merge(
            materialize(
                spans.withColumns({"status": status, "revision": F.lit(batch_id)})
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("revision")

    def _advance_clock(
        self, rows: DataFrame, batch_id: int
    ) -> tuple[str | None, str | None]:
        """Advance the event-time clock and return its values before and after the batch.

        Writes alternate between two files, so a replayed batch reads the same starting value.
        """
        previous = (
            files.read_text(self.spark, f"{self.folder}/clock/{(batch_id - 1) % 2}")
            or None
            if batch_id
            else None
        )
        current = rows.agg(
            F.greatest(F.max("ts"), F.lit(previous).cast("timestamp_ntz")).cast(
                "string"
            )
        ).first()[0]
        files.write_text(
            self.spark, f"{self.folder}/clock/{batch_id % 2}", current or ""
        )
        return previous, current


class ErrorBursts(LiveTable):
    """Each run's warnings and errors, sessionized with a maximum gap of one minute. Late lines can merge bursts."""

    feeds = ("job_logs",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = Archive(
            spark,
            f"{folder}/problem_lines",
            _LOG_LINES_SCHEMA,
            ["run_id", "line_no"],
            time="logged_at",
        )
        self._bursts = MergeTable(
            spark, f"{folder}/bursts", _BURSTS_SCHEMA, _merge_bursts, bucket_by_run()
        )

    def select(self, logs: DataFrame) -> DataFrame:
        return (
            logs.withColumns(
                {
                    "logged_at": parse_header_timestamp("line", ["WARN", "ERROR"]),
                    "level": parse_header_level("line"),
                }
            )
            .filter("logged_at IS NOT NULL")
            .select("run_id", "line_no", "logged_at", "level")
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        # Lines in the same gap-sized time slot always share a burst, so pre-aggregate to one row per run and slot.
        partial_bursts = (
            self._lines.add(rows, batch_id)
            .groupBy(
                "run_id",
                truncate_to_minutes("logged_at", BURST_GAP_MINUTES).alias("slot"),
            )
            .agg(
                F.min("logged_at").alias("began_at"),
                F.max("logged_at").alias("last_at"),
                F.count("*").alias("line_count"),
                F.count_if(F.col("level") == "ERROR").alias("error_count"),
            )
        )
        self._bursts.merge(partial_bursts.drop("slot"), batch_id)

    def read(self) -> DataFrame:
        return self._bursts.read().filter(F.col("line_count") >= MIN_BURST_LINES)


def _sum_window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cluster_id", "window_start", "window_day").agg(
        F.sum("ending_count").alias("ending_count"),
        F.sum("failure_count").alias("failure_count"),
    )


def _earliest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id").agg(
        F.min("deadline").alias("deadline"), F.min("ended_at").alias("ended_at")
    )


def _earliest_deadline(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "due_day").agg(F.min("deadline").alias("deadline"))


def _merge_bursts(pieces: DataFrame) -> DataFrame:
    """Merge each run's partial bursts that are at most ``BURST_GAP_MINUTES`` apart.

    The number of partial bursts per run is bounded by the run's duration in minutes.
    """
    run_window = Window.partitionBy("run_id").orderBy("began_at", "last_at")
    previous_max_end = F.max("last_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens",
            F.col("began_at")
            > previous_max_end + interval(f"{BURST_GAP_MINUTES} MINUTES"),
        )
        .withColumn("burst", F.count_if("opens").over(run_window))
        .groupBy("run_id", "burst")
        .agg(
            F.min("began_at").alias("began_at"),
            F.max("last_at").alias("last_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("error_count").alias("error_count"),
        )
    )
