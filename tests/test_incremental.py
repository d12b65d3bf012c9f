"""Test that incremental tables and streams produce the same result regardless of batching, replays and crashes."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobdeck.definitions import definition
from jobdeck.history.launcher import launcher_status
from jobdeck.maintenance import retention
from jobdeck.maintenance.report_store import ReportStore
from jobdeck.maintenance.run_history import RunHistory, event_archive
from jobdeck.session import scoped_settings
from jobdeck.sources import files, incremental
from jobdeck.sources.files import Progress, current_pass
from jobdeck.sources.tables import SCHEMAS, read_table, replace_table, table_path
from jobdeck.streaming.alerts import ErrorBursts, FailureAlerts, OverdueRuns
from jobdeck.streaming.runs import CallbackArchive, RunStatus, RunVerdicts
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    event,
    make_df,
    read_records,
    report,
    run,
    write_tables,
)


class Stop(Exception):
    """Raised to simulate an application crash."""


def make_overlapping_batches(data_dir, table):
    """Return two randomly ordered batches that share a third of the table's rows."""
    rows = read_records(data_dir, table)
    random.Random(3).shuffle(rows)
    return rows[: 2 * len(rows) // 3], rows[len(rows) // 3 :]


def inject_partial_write_failure(patch, module, function_name):
    """Patch a write function to write half its rows and then raise, simulating a crash during commit."""
    original_write = getattr(module, function_name)

    def write_partial_and_fail(df, *args):
        original_write(df.limit(df.count() // 2), *args)
        raise Stop

    patch.setattr(module, function_name, write_partial_and_fail)


def append_and_process_feeds(stream, data_dir, **rows_by_feed):
    """Append a file to each given feed and run the stream on all available input."""
    for feed in stream.feeds:
        Path(table_path(data_dir, feed)).mkdir(exist_ok=True)
    for feed, rows in rows_by_feed.items():
        table_dir = Path(table_path(data_dir, feed))
        pq.write_table(
            make_arrow_table(feed, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return stream.catch_up(str(data_dir), files_per_batch=1)


@pytest.fixture
def small_buckets(spark):
    with scoped_settings(spark, {incremental.BUCKET_BYTES_SETTING: "6000"}):
        yield


@pytest.mark.parametrize("torn", ["append_rows", "replace_partitions"])
def test_report_store_recovers_from_partial_write(
    spark, small_buckets, awkward_dir, tmp_path, torn
):
    first_df, second_df = (
        make_df(spark, "app_reports_raw", rows)
        for rows in make_overlapping_batches(awkward_dir, "app_reports_raw")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_partial_write_failure(patch, incremental, torn)
        ReportStore(spark, str(tmp_path)).merge(first_df)
    store = ReportStore(spark, str(tmp_path))
    for batch in (second_df, first_df, first_df):
        store.merge(batch)
    expected = assert_matches_sql(
        store.read(), awkward_dir, definition("app_report_upsert")
    )
    assert store.quarantined().count() == sum(row[2] for row in expected)


def test_interrupted_manifest_commit_leaves_table_unchanged(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = incremental.MergeTable(
        spark, str(tmp_path), "total BIGINT, key INT", sum_by_key
    )
    increments_df = make_df(spark, "total BIGINT, key INT", [(1, 1), (1, 2)])
    table.merge(increments_df, batch=0)
    table.merge(increments_df, batch=1)
    files.write_text(spark, f"{tmp_path}/_manifest/0", '{"version": 2, "next_')
    assert_rows(table.read(), [(1, 1), (1, 2)])
    for _ in range(2):
        table.merge(increments_df, batch=1)
    assert_rows(table.read(), [(2, 1), (2, 2)])


def test_batch_is_not_committed_until_malformed_and_unmatched_rows_are_saved(
    spark, tmp_path
):
    store = ReportStore(spark, f"{tmp_path}/reports")
    history = RunHistory(spark, f"{tmp_path}/runs")
    # Include a synthetic response that is not valid JSON.
    responses_df = make_df(
        spark, "app_reports_raw", [report("a", 1, "FAILED"), ("a", "<html>", 2, at())]
    )
    unmatched_df = make_df(spark, "launcher_events", [event(1, 1, "state", "LOST")])
    with pytest.MonkeyPatch.context() as patch:
        inject_partial_write_failure(patch, incremental, "replace_table")
        for merge, batch in [
            (store.merge, responses_df),
            (history.merge_events, unmatched_df),
        ]:
            with pytest.raises(Stop):
                merge(batch)
    assert store.read().isEmpty()

    store.merge(responses_df)
    assert_rows(
        store.read().select("fetch_count", "malformed_count", "final_status"),
        [(2, 1, "FAILED")],
    )
    history.merge_events(unmatched_df)
    assert store.quarantined().count() == history.unmatched_events().count() == 1
    history.add_runs(make_df(spark, "runs", [run(1, job_type="spark")]))
    assert_rows(history.read().select("event_count"), [(1,)])


def test_archive_ignores_uncommitted_task_output_from_failed_append(spark, tmp_path):
    batch = make_df(spark, "launcher_events", [event(1, 1, "state", "LOST")])
    batch.write.parquet(
        str(
            tmp_path
            / "_temporary/0/task_202503090130_0001_m_000000/event_day=2025-03-09/batch=0"
        )
    )
    archive = event_archive(spark, str(tmp_path))
    archive.add(batch, 0)
    assert archive.read().count() == 1


def test_run_history_counts_callbacks_for_late_arriving_runs(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = (
        make_df(spark, "launcher_events", rows)
        for rows in make_overlapping_batches(awkward_dir, "launcher_events")
    )
    runs_df = read_table(spark, awkward_dir, "runs")
    history = RunHistory(spark, str(tmp_path))
    history.add_runs(runs_df.filter("exec_id < 20"))
    history.merge_events(first_df)
    history.add_runs(runs_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_partial_write_failure(patch, incremental, "replace_partitions")
        history.merge_events(second_df)
    history.merge_events(second_df)
    expected = assert_matches_sql(
        history.read(), awkward_dir, definition("run_history_merge")
    )
    matched_count = sum(row[3] for row in expected)
    assert (
        history.unmatched_events().count()
        == first_df.union(second_df).distinct().count() - matched_count
    )


def test_run_added_between_failure_and_retry_counts_callbacks_once(spark, tmp_path):
    def fail_merge(*_):
        raise Stop

    history = RunHistory(spark, str(tmp_path))
    batch = make_df(spark, "launcher_events", [event(1, 1, "state", "LOST")])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(incremental.MergeTable, "merge", fail_merge)
        history.merge_events(batch)
    assert history.unmatched_events().count() == 1
    history.add_runs(make_df(spark, "runs", [run(1, job_type="spark")]))
    history.merge_events(batch)
    assert_rows(history.read().select("event_count", "terminal_state"), [(1, "LOST")])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    history.add_runs(
        make_df(
            spark,
            "runs",
            [run(day, job_type="spark", started_at=at(days=day)) for day in (0, 1)],
        )
    )
    files_before = list_data_files(tmp_path / "history")
    history.merge_events(
        make_df(spark, "launcher_events", [event(1, 1, "state", "LOST", days=5)])
    )
    assert {
        path.parts[0] for path in files_before ^ list_data_files(tmp_path / "history")
    } == {"run_day=2025-03-10"}
    assert_rows(
        history.read().select("run_id", "terminal_state"), [(0, None), (1, "LOST")]
    )


def make_callbacks_df(spark, run_ids):
    """Build an application info event and a terminal event for each run in the range, at 1,000 runs per day."""
    return (
        spark.range(run_ids.start, run_ids.stop)
        .selectExpr(
            "id AS run_id",
            f"TIMESTAMP_NTZ '{at()}' + make_dt_interval(int(id DIV 1000), 0, int(id % 1000)) AS ts",
            "inline(array(struct(1L, 'info', 'RUNNING'), struct(2L, 'state', 'LOST'))) AS (seq, kind, state)",
            "concat('application_1_', id) AS app_id",
        )
        .withColumn("received_at", F.col("ts"))
    )


def ingest_batch(job, events_df, batch):
    responses_df = events_df.selectExpr(
        "app_id", "'{}' AS body", "seq AS fetch_no", "ts AS fetched_at"
    )
    if isinstance(job, RunHistory):
        runs_df = events_df.selectExpr(
            "run_id", "'p' AS project", "'spark' AS job_type", "ts AS started_at"
        )
        job.add_runs(runs_df.distinct())
        job.merge_events(events_df)
    elif isinstance(job, ReportStore):
        job.merge(responses_df)
    else:
        logs_df = events_df.selectExpr(
            "run_id", "seq AS line_no", "concat(ts, '.000 WARN slow') AS line"
        )
        feed_dfs = {
            "launcher_events": events_df,
            "app_reports_raw": responses_df,
            "job_logs": logs_df,
        }
        job.apply(job.select(*[feed_dfs[feed] for feed in job.feeds]), batch)


@pytest.mark.parametrize(
    "kind", [RunHistory, ReportStore, RunVerdicts, OverdueRuns, ErrorBursts]
)
def test_small_batch_io_stays_bounded_as_history_grows(
    spark, small_buckets, tmp_path, kind
):
    original_read = incremental._PartitionedParquet._read
    original_write = incremental.replace_partitions
    row_counts = Counter()

    def read_and_count(table, partition_dirs):
        stored_df = original_read(table, partition_dirs)
        row_counts[history_days, "read"] += stored_df.count()
        return stored_df

    def write_and_count(merged_df, *args):
        row_counts[history_days, "written"] += merged_df.count()
        original_write(merged_df, *args)

    for history_days in (1, 20):
        job = kind(spark, str(tmp_path / str(history_days)))
        initial_run_count = 1000 * history_days - 10
        ingest_batch(job, make_callbacks_df(spark, range(initial_run_count)), batch=0)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(incremental._PartitionedParquet, "_read", read_and_count)
            patch.setattr(incremental, "replace_partitions", write_and_count)
            ingest_batch(
                job,
                make_callbacks_df(
                    spark, range(initial_run_count - 2, initial_run_count + 3)
                ),
                batch=1,
            )
    for metric in ("read", "written"):
        assert 0 < row_counts[20, metric] < 3 * row_counts[1, metric], row_counts


@pytest.mark.parametrize("torn", ["archive/job_logs", "store/runs", "store/run_props"])
def test_retention_resumes_without_losing_or_duplicating_rows(
    spark, awkward_dir, tmp_path, torn
):
    store_dir = str(tmp_path / "store")
    archive_dir = str(tmp_path / "archive")
    shutil.copytree(awkward_dir, store_dir)

    def write_with_injected_failure(df, path, *args):
        if torn not in path:
            return replace_table(df, path, *args)
        replace_table(df.limit(1), path)
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(retention, "replace_table", write_with_injected_failure)
        retention.apply_retention(spark, store_dir, archive_dir)
    summary = assert_matches_sql(
        retention.apply_retention(spark, store_dir, archive_dir),
        awkward_dir,
        definition("history_retention"),
    )
    for table, _, rows_archived, _, rows_after in summary:
        retained_df = read_table(spark, store_dir, table)
        archived_df = read_table(spark, archive_dir, table)
        assert rows_archived and (archived_df.count(), retained_df.count()) == (
            rows_archived,
            rows_after,
        )
        assert_rows(
            retained_df.union(archived_df.distinct()),
            read_table(spark, awkward_dir, table).distinct().collect(),
        )


def test_retention_preserves_partitioning_and_skips_unaffected_partitions(
    spark, tmp_path
):
    runs = [run(1, ended_at=at()), run(2, exec_id=2, started_at=at(days=40))]
    store_dir = write_tables(tmp_path / "store", runs=runs, run_props=[], job_logs=[])
    run_ids_by_host = {"007": [2], "a/b+c d%": [1, 2], "old": [1], None: [2, 2]}
    rows = [
        (*event(run_id, seq, "info", "LOST"), host, 1)
        for seq, host in enumerate(run_ids_by_host)
        for run_id in run_ids_by_host[host]
    ]
    table_dir, archive_table_dir = (
        tmp_path / dir_name / "launcher_events.parquet"
        for dir_name in ("store", "archive")
    )
    events_df = make_df(
        spark, f"{SCHEMAS['launcher_events']}, host STRING, day INT", rows
    )
    replace_table(events_df, str(table_dir), ["host", "day"])
    files_before = list_data_files(table_dir)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        inject_partial_write_failure(patch, retention, "replace_partitions")
        retention.apply_retention(spark, store_dir, str(tmp_path / "archive"))
    summary_df = retention.apply_retention(spark, store_dir, str(tmp_path / "archive"))
    assert_rows(
        summary_df.filter("table_name = 'launcher_events'"),
        [("launcher_events", 6, 2, 1, 3)],
    )
    assert_rows(
        spark.read.parquet(str(table_dir)), {row for row in rows if row[0] == 2}
    )
    assert {path.parent for path in list_data_files(table_dir)} == {
        path.parent for path in files_before
    }
    assert {path.parts[0] for path in list_data_files(table_dir) & files_before} == {
        "host=007"
    }
    assert_rows(
        spark.read.parquet(str(archive_table_dir)), [row for row in rows if row[0] == 1]
    )
    assert (archive_table_dir / "host=old/day=1").is_dir()


def test_retention_preserves_columns_not_in_schema(spark, awkward_dir, tmp_path):
    store_dir = shutil.copytree(awkward_dir, tmp_path / "store")
    logs = pq.read_table(store_dir / "job_logs.parquet")
    pq.write_table(
        logs.append_column("host", [["node1"] * len(logs)]),
        store_dir / "job_logs.parquet",
    )
    retention.apply_retention(spark, str(store_dir), str(tmp_path / "archive"))
    for data_dir in (store_dir, tmp_path / "archive"):
        assert_rows(
            spark.read.parquet(str(data_dir / "job_logs.parquet"))
            .select("host")
            .distinct(),
            [("node1",)],
        )


@pytest.mark.parametrize(
    ("kind", "name", "torn"),
    [
        (RunStatus, "run_status_stream", "replace_partitions"),
        (RunVerdicts, "run_outcome_stream", "replace_partitions"),
        (CallbackArchive, "event_archive_stream", "append_rows"),
        (FailureAlerts, "failure_alert_stream", "replace_partitions"),
        (OverdueRuns, "overdue_runs_stream", "replace_partitions"),
        (ErrorBursts, "log_error_bursts_stream", "append_rows"),
    ],
)
def test_stream_handles_out_of_order_data_partial_write_and_replay(
    spark, awkward_dir, tmp_path, kind, name, torn
):
    def create_stream():
        return kind(
            spark,
            str(tmp_path / "state"),
            *([awkward_dir] if kind is FailureAlerts else []),
        )

    def apply_and_fail(df, batch):
        create_stream().apply(df, batch)
        raise Stop

    batches_by_feed = {
        feed: make_overlapping_batches(awkward_dir, feed) for feed in kind.feeds
    }
    append_and_process_feeds(
        create_stream(),
        tmp_path,
        **{feed: batches[0] for feed, batches in batches_by_feed.items()},
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        inject_partial_write_failure(patch, incremental, torn)
        append_and_process_feeds(
            create_stream(),
            tmp_path,
            **{feed: batches[1] for feed, batches in batches_by_feed.items()},
        )
    failing_stream = create_stream()
    failing_stream.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        append_and_process_feeds(failing_stream, tmp_path)
    assert_matches_sql(
        append_and_process_feeds(create_stream(), tmp_path),
        awkward_dir,
        definition(name),
    )


@pytest.mark.parametrize("file_count", [1, 3])
def test_stream_reads_single_and_multi_file_tables_in_place(
    spark, awkward_dir, tmp_path, file_count
):
    events_df = read_table(spark, awkward_dir, "launcher_events")
    events_with_host_df = events_df.withColumn(
        "host", F.pmod("seq", F.lit(file_count))
    ).coalesce(1)
    events_with_host_df.write.parquet(
        table_path(tmp_path, "launcher_events"), partitionBy="host"
    )
    shutil.copy(table_path(awkward_dir, "app_reports_raw"), tmp_path)
    outcomes_df = RunVerdicts(spark, str(tmp_path / "state")).catch_up(
        str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(outcomes_df, awkward_dir, definition("run_outcome_stream"))
    assert len(list((tmp_path / "state/progress/commits").glob("[0-9]"))) == file_count


def test_launcher_status_supports_stateful_streaming(spark, awkward_dir, tmp_path):
    for batch_id, rows in enumerate(
        make_overlapping_batches(awkward_dir, "launcher_events")
    ):
        pq.write_table(
            make_arrow_table("launcher_events", rows), tmp_path / f"{batch_id}.parquet"
        )
    stream_df = (
        spark.readStream.schema(SCHEMAS["launcher_events"])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path))
    )
    writer = (
        launcher_status(stream_df)
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("status")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_matches_sql(
        spark.table("status"), awkward_dir, definition("run_status_stream")
    )


def test_late_reports_and_callbacks_update_run_outcome(spark, tmp_path):
    stream = RunVerdicts(spark, str(tmp_path / "state"))
    assert_rows(
        append_and_process_feeds(
            stream, tmp_path, app_reports_raw=[report("b", 1, "UNDEFINED")]
        ),
        [],
    )
    final_events = [event(1, 2, "info", "RUNNING", "b"), event(1, 3, "state", "LOST")]
    assert_rows(
        append_and_process_feeds(stream, tmp_path, launcher_events=final_events),
        [(1, "LOST", "b", "UNDEFINED", False)],
    )
    responses = [report("b", 2, "SUCCEEDED"), ("b", "<html>", 3, at())]
    assert_rows(
        append_and_process_feeds(stream, tmp_path, app_reports_raw=responses),
        [(1, "LOST", "b", "SUCCEEDED", True)],
    )
    assert_rows(
        append_and_process_feeds(
            stream, tmp_path, launcher_events=[event(1, 1, "info", "RUNNING", "a")]
        ),
        [(1, "LOST", "a", None, False)],
    )


def test_overdue_alert_is_raised_on_timeout_then_updated_and_retracted(spark, tmp_path):
    stream = OverdueRuns(spark, str(tmp_path / "state"))

    def process_events(*events):
        return append_and_process_feeds(stream, tmp_path, launcher_events=events)

    assert_rows(
        process_events(
            event(1, 1, "state", "RUNNING"), event(2, 1, "state", "FINISHED", hours=1)
        ),
        [],
    )
    assert_rows(
        process_events(event(3, 1, "state", "FINISHED", minutes=61)),
        [(1, at(hours=1), None, "open")],
    )
    assert_rows(
        process_events(event(1, 3, "state", "LOST", hours=2)),
        [(1, at(hours=1), at(hours=2), "ended_late")],
    )
    assert_rows(process_events(event(1, 2, "state", "FINISHED", hours=1)), [])


def test_late_log_line_merges_adjacent_bursts(spark, tmp_path):
    def make_warning_logs(*minutes):
        return [
            (1, minute, f"2025-03-09 01:{30 + minute}:00.000 WARN slow")
            for minute in minutes
        ]

    stream = ErrorBursts(spark, str(tmp_path / "state"))
    assert (
        append_and_process_feeds(
            stream, tmp_path, job_logs=make_warning_logs(0, 1, 2, 3, 4, 6, 7, 8, 9, 10)
        ).count()
        == 2
    )
    assert_rows(
        append_and_process_feeds(stream, tmp_path, job_logs=make_warning_logs(4, 5)),
        [(1, at(), at(minutes=10), 11, 0)],
    )


def test_progress_supports_special_characters_in_step_names(spark, tmp_path):
    Progress(spark, str(tmp_path)).record("../a: b")
    assert Progress(spark, str(tmp_path)).is_done("../a: b")
    assert not Progress(spark, str(tmp_path)).is_done("a: b")


def test_current_pass_resumes_until_completed(spark, tmp_path):
    with pytest.raises(Stop), current_pass(spark, str(tmp_path)) as interrupted_pass:
        raise Stop
    with current_pass(spark, str(tmp_path)) as resumed_pass:
        assert resumed_pass == interrupted_pass
    with current_pass(spark, str(tmp_path)) as next_pass:
        assert next_pass != interrupted_pass
