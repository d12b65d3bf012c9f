"""Maintain the latest history report for each application and find reports that still need to be fetched."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.functions.reports import is_conclusive_status
from jobdeck.history.launcher import launcher_status
from jobdeck.history.reports import (
    REPORT_COLUMNS,
    get_malformed_fetches,
    parse_fetches,
    report_ordering_struct,
)
from jobdeck.session import run_concurrently
from jobdeck.sources.incremental import (
    Archive,
    MergeTable,
    QuarantineTable,
    bucket_by_app,
)
from jobdeck.sources.tables import SCHEMAS

_FETCHES_SCHEMA = """
    app_id STRING, fetch_no BIGINT, fetched_at TIMESTAMP_NTZ,
    app_state STRING, final_status STRING, diagnostics STRING, is_malformed BOOLEAN, malformed_body STRING"""
_CURRENT_REPORTS_SCHEMA = """
    app_id STRING, fetch_count BIGINT, malformed_count BIGINT,
    report STRUCT<fetch_no BIGINT, app_state STRING, final_status STRING, diagnostics STRING>"""


class ReportStore:
    """Manage ``current_reports``, the ``malformed_reports`` quarantine table and the archive of parsed ``fetches``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._fetches = Archive(
            spark,
            f"{base_dir}/fetches",
            _FETCHES_SCHEMA,
            ["app_id", "fetch_no"],
            time="fetched_at",
        )
        self._quarantine = QuarantineTable(
            spark, f"{base_dir}/malformed_reports", SCHEMAS["app_reports_raw"]
        )
        self._current = MergeTable(
            spark,
            f"{base_dir}/current_reports",
            _CURRENT_REPORTS_SCHEMA,
            _combine,
            bucket_by_app(),
        )

    def merge(self, raw_reports: DataFrame) -> None:
        """Merge responses that are not yet archived, plus any archived by an interrupted merge.

        The result is independent of batch boundaries, batch order, and duplicates within or across batches.
        """
        batch_id = self._current.next_batch()
        new_fetches = self._fetches.add(raw_reports, batch_id, parse_fetches)
        quarantine = partial(
            self._quarantine.put, get_malformed_fetches(new_fetches), batch_id
        )
        updates = new_fetches.select(
            "app_id",
            F.lit(1).alias("fetch_count"),
            F.col("is_malformed").cast("int").alias("malformed_count"),
            report_ordering_struct(*REPORT_COLUMNS).alias("report"),
        )
        publish, _ = run_concurrently(
            new_fetches.sparkSession,
            partial(self._current.stage, updates, batch_id),
            quarantine,
        )
        publish()

    def read(self) -> DataFrame:
        """Return the fetch counts and latest well-formed report for each application."""
        return self._current.read().select(
            "app_id", "fetch_count", "malformed_count", "report.*"
        )

    def quarantined(self) -> DataFrame:
        """Return the raw responses that were not valid JSON objects."""
        return self._quarantine.read()


def missing_reports(events: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Return ``app_id`` and the next ``fetch_no`` for applications of finished runs that lack a conclusive report."""
    finished_apps = (
        launcher_status(events)
        .dropna(subset=["app_id", "terminal_state"])
        .select("app_id")
        .distinct()
    )
    latest_reports = (
        parse_fetches(raw_reports)
        .groupBy("app_id")
        .agg(
            F.max("fetch_no").alias("last_fetch_no"),
            F.max(report_ordering_struct("final_status")).alias("report"),
        )
    )
    return (
        finished_apps.join(latest_reports, "app_id", "left")
        .filter(~is_conclusive_status("report.final_status"))
        .select("app_id", (F.zeroifnull("last_fetch_no") + 1).alias("fetch_no"))
    )


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app_id").agg(
        F.sum("fetch_count").alias("fetch_count"),
        F.sum("malformed_count").alias("malformed_count"),
        F.max("report").alias("report"),
    )
