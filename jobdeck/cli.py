"""Command-line interface. Every command exits with 0 on success and a non-zero status on failure."""

import argparse
import logging
import re
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from jobdeck import catalog
from jobdeck.jobs import Job, JobError, RunIdentity, backfill, run_steps, run_together
from jobdeck.jobs.definition import read_properties
from jobdeck.jobs.runner import split_date_range
from jobdeck.maintenance.queries import fetch_missing_reports
from jobdeck.maintenance.report_store import ReportStore
from jobdeck.maintenance.retention import RETENTION_DAYS, apply_retention
from jobdeck.maintenance.run_history import RunHistory
from jobdeck.session import build_session
from jobdeck.sources.exports import FORMATS, write_export
from jobdeck.sources.history_service import HistoryService
from jobdeck.sources.tables import SCHEMAS
from jobdeck.streaming.alerts import ErrorBursts, FailureAlerts, OverdueRuns
from jobdeck.streaming.live_table import FILES_PER_BATCH
from jobdeck.streaming.runs import CallbackArchive, RunStatus, RunVerdicts

log = logging.getLogger(__name__)

_SIMPLE_PROPERTY_PATTERN = re.compile(
    r"^[ \t]*([\w.]++)[ \t]*+[=:]?+[ \t]*+([^\\\n]*)$", re.MULTILINE
)

_STREAMS = {
    "run-status": RunStatus,
    "run-verdicts": RunVerdicts,
    "callback-archive": CallbackArchive,
    "failure-alerts": FailureAlerts,
    "overdue-runs": OverdueRuns,
    "error-bursts": ErrorBursts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in catalog.reports().items():
            print(f"{name:30} {report.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobdeck").setLevel(logging.INFO)
    try:
        return args.action(spark or build_session(_resolve_app_name(args)), args) or 0
    except JobError as error:
        log.error("%s", error)
        return 1


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    results = run_together(
        spark, [_load_job(spark, path, args) for path in args.job_files]
    )
    return max(result.exit_code for result in results)


def _cmd_flow(spark: SparkSession, args: argparse.Namespace) -> int:
    return run_steps(
        spark,
        {path: _load_job(spark, path, args) for path in args.job_files},
        args.progress,
    ).exit_code


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    date_ranges = split_date_range(args.first_day, args.last_day, args.days)
    return backfill(
        spark, _load_job(spark, args.job_file, args), date_ranges, args.progress
    ).exit_code


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = catalog.reports()[args.name]
    result = (
        report(spark, args.data, args.tables)
        if catalog.writes_tables(report)
        else report(spark, args.data)
    )
    if args.output:
        write_export(result, args.output, args.format)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table_cls = _STREAMS[args.name]
    live_table = (
        FailureAlerts(spark, args.state, args.data)
        if table_cls is FailureAlerts
        else table_cls(spark, args.state)
    )
    live_table.start(args.data, args.every, args.files_per_batch).awaitTermination()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    batch = spark.read.schema(SCHEMAS[args.table]).parquet(args.batch)
    if args.table == "app_reports_raw":
        ReportStore(spark, args.store).merge(batch)
    elif args.table == "runs":
        RunHistory(spark, args.store).add_runs(batch)
    else:
        RunHistory(spark, args.store).merge_events(batch)


def _cmd_retain(spark: SparkSession, args: argparse.Namespace) -> None:
    apply_retention(spark, args.data, args.archive, args.days).show()


def _cmd_fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    fetched_reports = fetch_missing_reports(
        spark, args.data, HistoryService(args.service, args.connections), args.output
    )
    unanswered_count = spark.read.parquet(f"{args.output}/unanswered").count()
    log.info(
        "%d reports are fetched, and %d applications got no answer",
        fetched_reports.count(),
        unanswered_count,
    )
    return 1 if unanswered_count else 0


def _load_job(spark: SparkSession, path: str, args: argparse.Namespace) -> Job:
    system_props = read_properties(spark, args.system) if args.system else {}
    return Job.load(spark, path, _build_run_identity(args), system_props).override(
        dict(args.set)
    )


def _build_run_identity(args: argparse.Namespace) -> RunIdentity:
    return RunIdentity(args.project, args.flow, args.exec_id, args.attempt)


def _resolve_app_name(args: argparse.Namespace) -> str:
    """Resolve the Spark application name.

    The name is needed before Spark can read the job file, so only simple key-value lines of a local file are parsed.
    """
    if "attempt" not in args:
        return f"jobdeck {args.command}"
    path = Path(
        (args.job_file if "job_file" in args else args.job_files[0]).removeprefix(
            "file:"
        )
    )
    text = path.read_text(encoding="utf-8", errors="replace") if path.is_file() else ""
    return Job(
        dict([*_SIMPLE_PROPERTY_PATTERN.findall(text), *args.set]),
        _build_run_identity(args),
    ).cluster_name


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobdeck", description="Run scheduled jobs and analyse their history."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    launch_opts = argparse.ArgumentParser(add_help=False)
    launch_opts.add_argument(
        "--set", action="append", default=[], type=_parse_key_value, metavar="KEY=VALUE"
    )
    launch_opts.add_argument(
        "--system", help="properties file with system-wide connection settings"
    )
    launch_opts.add_argument("--project")
    launch_opts.add_argument("--flow")
    launch_opts.add_argument("--exec-id", type=int)
    launch_opts.add_argument("--attempt", type=int)
    resume_opts = argparse.ArgumentParser(add_help=False)
    resume_opts.add_argument(
        "--progress", required=True, help="folder that records what is finished"
    )
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument(
        "--data", required=True, help="folder that holds NAME.parquet for each table"
    )

    add_command(
        "run", _cmd_run, "run a SQL or transform job, or several at once", launch_opts
    ).add_argument("job_files", nargs="+")

    flow_parser = add_command(
        "flow",
        _cmd_flow,
        "run jobs in order, skipping those that already succeeded",
        launch_opts,
        resume_opts,
    )
    flow_parser.add_argument("job_files", nargs="+")

    backfill_parser = add_command(
        "backfill",
        _cmd_backfill,
        "run a SQL job over successive ranges of days",
        launch_opts,
        resume_opts,
    )
    backfill_parser.add_argument("job_file")
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)
    backfill_parser.add_argument("--days", type=int, default=7, help="days per range")

    add_command("list", None, "list the reports")

    report_parser = add_command(
        "report", _cmd_report, "compute a report and show or export it", data_opts
    )
    report_parser.add_argument("name", choices=catalog.reports(), metavar="NAME")
    report_parser.add_argument("--output", help="folder to export the result to")
    report_parser.add_argument("--format", choices=FORMATS, default="parquet")
    report_parser.add_argument(
        "--tables", help="folder for the tables and models that the report keeps"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a live table current as files land in the input tables",
        data_opts,
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--state", required=True, help="folder for the result and the saved progress"
    )
    stream_parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    merge_parser = add_command(
        "merge", _merge, "merge one batch into the report store or the run history"
    )
    merge_parser.add_argument(
        "table", choices=("app_reports_raw", "runs", "launcher_events")
    )
    merge_parser.add_argument("batch", help="Parquet file or folder")
    merge_parser.add_argument("--store", required=True)

    retain_parser = add_command(
        "retain",
        _cmd_retain,
        "archive old executions and rewrite the history tables",
        data_opts,
    )
    retain_parser.add_argument(
        "--archive",
        required=True,
        help="a new folder for each pass; the same one resumes it",
    )
    retain_parser.add_argument("--days", type=int, default=RETENTION_DAYS)

    fetch_parser = add_command(
        "fetch", _cmd_fetch, "fetch the reports that ended runs still lack", data_opts
    )
    fetch_parser.add_argument(
        "--service", default=HistoryService.url, help="address of the history service"
    )
    fetch_parser.add_argument(
        "--connections", type=int, default=HistoryService.connections
    )
    fetch_parser.add_argument("--output", required=True)
    return parser
