"""Run the maintenance jobs on a directory of input tables without modifying them.

Output tables are written to ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.maintenance.report_store import ReportStore, missing_reports
from jobdeck.maintenance.retention import RETAINED_TABLES, apply_retention
from jobdeck.maintenance.run_history import RunHistory
from jobdeck.sources.files import Progress, current_pass
from jobdeck.sources.history_service import HistoryService
from jobdeck.sources.replay import arrival_batches
from jobdeck.sources.scratch import scratch_folder
from jobdeck.sources.tables import read_table, read_tables, replace_tables


def app_report_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored responses into the current reports table in fetch order."""
    store = ReportStore(spark, output_dir or scratch_folder(spark, "reports"))
    for batch in arrival_batches(spark, data_dir, "app_reports_raw"):
        store.merge(batch)
    return store.read()


def run_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stored launcher events into the Spark run history in arrival order."""
    history = RunHistory(spark, output_dir or scratch_folder(spark, "run-history"))
    history.add_runs(read_table(spark, data_dir, "runs"))
    for batch in arrival_batches(spark, data_dir, "launcher_events"):
        history.merge_events(batch)
    return history.read()


def history_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run a retention pass on a copy of the history tables and report the archived and removed row counts."""
    base_dir = output_dir or scratch_folder(spark, "retention")
    with current_pass(spark, f"{base_dir}/archives") as archive_dir:
        progress = Progress(spark, f"{archive_dir}/_progress")
        if not progress.is_done("copy"):
            source_tables = {
                f"{table}.parquet": read_table(spark, data_dir, table)
                for table in RETAINED_TABLES
            }
            replace_tables(f"{base_dir}/store", **source_tables)
            progress.record("copy")
        return apply_retention(spark, f"{base_dir}/store", archive_dir)


def fetch_missing_reports(
    spark: SparkSession,
    data_dir: str,
    service: HistoryService,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch the missing reports of finished runs into ``fetched_reports`` as a new batch of raw responses."""
    pending_fetches = missing_reports(
        *read_tables(spark, data_dir, "launcher_events", "app_reports_raw")
    )
    return service.fetch(
        pending_fetches, output_dir or scratch_folder(spark, "fetched-reports")
    )
