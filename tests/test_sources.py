"""Test exports, JDBC reads, report fetching and scratch storage. All credentials are dummy test values."""

import io
import itertools
import urllib.error
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from jobdeck.maintenance.queries import fetch_missing_reports
from jobdeck.sources.exports import FORMATS, read_export, write_export
from jobdeck.sources.history_service import REPORT_PATH, HistoryService
from jobdeck.sources.jdbc import DEFAULT_DRIVER_CLASS, Connection, Ranges, jdbc_scan
from jobdeck.sources.replay import arrival_batches
from jobdeck.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
)
from tests.helpers import (
    assert_rows,
    at,
    event,
    make_df,
    get_physical_plan,
    read_records,
    report,
    write_tables,
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, file_format):
    tokens = [
        "",
        "a",
        ",",
        "\t",
        "|",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        " ",
        "#",
        "\0",
        "\ufeff",
        "é\U0001f600",
        "\\N",
        "null",
    ]
    texts = [None, "x" * 2_000_000, *map("".join, itertools.product(tokens, repeat=3))]
    rows = [
        (text, number, at(microseconds=number), text)
        for number, text in enumerate(texts)
    ] + [(None,) * 4] * 2
    schema = "first STRING, number BIGINT, time TIMESTAMP_NTZ, last STRING"
    for _ in range(2):
        write_export(make_df(spark, schema, rows), str(tmp_path / "out"), file_format)
    assert_rows(read_export(spark, str(tmp_path / "out"), file_format, schema), rows)


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export(spark.range(1), str(tmp_path / target), "csv")
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_connection_settings_fall_back_from_job_to_system_to_default():
    job = {"db.url": "", "user.name": "me", "passowrd": "made-up"}
    system = {"db.url": "jdbc:x", "user.name": "other"}
    connection = Connection.resolve(
        job, {**system, "password": "unused", "driver.class": ""}
    )
    assert connection == Connection("jdbc:x", "me", "made-up", DEFAULT_DRIVER_CLASS)
    assert "made-up" not in repr(connection)
    with pytest.raises(ValueError, match="db.url"):
        Connection.resolve(job, {})


@pytest.fixture(scope="module")
def database(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = Connection(
        url, password="made-up", driver_class="org.apache.derby.jdbc.EmbeddedDriver"
    )
    items = make_df(
        spark,
        "id INT, zone INT, name STRING",
        [(0, 7, "low"), (1, None, " a "), (2, -9, ""), (3, 99, None), (4, 7, "é")],
    )
    items.write.format("jdbc").options(**connection.options(), dbtable="items").save()
    return connection


@pytest.mark.parametrize(
    "source", [{"table": "items"}, {"query": "SELECT * FROM items"}]
)
@pytest.mark.parametrize("count", [1, 4])
def test_partitioned_jdbc_scan_reads_each_matching_row_once(
    spark, database, source, count
):
    df = jdbc_scan(
        spark, database, ranges=Ranges("zone", 5, 20, count), **source
    ).filter("id > 0")
    assert_rows(df, [(1, None, " a "), (2, -9, ""), (3, 99, None), (4, 7, "é")])
    assert f"numPartitions={count}" in get_physical_plan(
        df
    ) and "*GreaterThan(id,0)" in get_physical_plan(df)
    assert "made-up" not in get_physical_plan(df)


def test_jdbc_scan_requires_exactly_one_source(spark, database):
    with pytest.raises(ValueError, match="exactly one"):
        jdbc_scan(spark, database, "items", "SELECT 1")


def test_jdbc_scan_rejects_server_with_incompatible_identifier_quoting(spark):
    with pytest.raises(ValueError, match="backticks"):
        jdbc_scan(spark, Connection("jdbc:hive2://host.example/db"), "items")


def test_fetches_only_missing_or_non_final_reports_for_completed_runs(spark, tmp_path):
    apps = ["settled", "undefined", "malformed", "never", "never", "running"]
    events = [
        event(run_id, 1, "info", "RUNNING", app_id)
        for run_id, app_id in enumerate(apps)
    ]
    events += [event(run_id, 2, "state", "FAILED") for run_id in (0, 1, 2, 3, 4, 9)]
    existing_reports = [
        report("settled", 1, "KILLED"),
        ("settled", "", 2, at()),
        report("undefined", 4, "UNDEFINED"),
        ("malformed", "<", 2, at()),
    ]
    data_dir = write_tables(
        tmp_path / "data", launcher_events=events, app_reports_raw=existing_reports
    )
    response_dir = Path(f"{tmp_path}{REPORT_PATH}")
    response_dir.mkdir(parents=True)
    for app_id in apps:
        (response_dir / app_id).write_text(f"about {app_id} é", encoding="utf-8")
    fetched = fetch_missing_reports(
        spark, data_dir, HistoryService(tmp_path.as_uri()), str(tmp_path)
    )
    expected = [
        (app_id, f"about {app_id} é", fetch_no)
        for app_id, fetch_no in [("undefined", 5), ("malformed", 3), ("never", 1)]
    ]
    assert_rows(fetched.dropna().drop("fetched_at"), expected)


def test_fetch_keeps_partial_results_and_rerun_requests_only_failed_ids(
    spark, tmp_path
):
    response_dir = Path(f"{tmp_path}{REPORT_PATH}")
    response_dir.mkdir(parents=True)
    requested_apps = make_df(
        spark, "app_id STRING, fetch_no BIGINT", [(app_id, 1) for app_id in "abcde"]
    )
    service = HistoryService(
        tmp_path.as_uri(), connections=1, backoff_seconds=0, batch_size=3
    )

    def fetch(available_ids, body):
        for app_id in available_ids:
            (response_dir / app_id).write_text(body)
        fetched = dict(
            service.fetch(requested_apps, str(tmp_path))
            .select("app_id", "body")
            .collect()
        )
        return fetched, [
            row.app_id
            for row in spark.read.parquet(str(tmp_path / "unanswered")).collect()
        ]

    assert fetch("abde", "first") == (dict.fromkeys("abde", "first"), ["c"])
    assert fetch("abcde", "second") == (
        {**dict.fromkeys("abde", "first"), "c": "second"},
        [],
    )


@pytest.mark.parametrize(
    ("answers", "body"),
    [
        ([503, OSError(), 200], "200"),
        ([429, 200], "200"),
        ([404], "404"),
        ([500, 502, 503], "503"),
        ([OSError()] * 3, None),
    ],
)
def test_fetch_retries_only_transient_errors(monkeypatch, answers, body):
    responses = iter(answers)

    def fake_urlopen(url, timeout):
        assert url == "http://service.example/ws/v1/applicationhistory/apps/..%2Fapp"
        response = next(responses)
        if response == 200:
            return io.BytesIO(b"200")
        if isinstance(response, OSError):
            raise response
        raise urllib.error.HTTPError(
            url, response, "", {}, io.BytesIO(b"%d" % response)
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    service = HistoryService("http://service.example/", backoff_seconds=0)
    if body is None:
        with pytest.raises(OSError):
            service.report("../app")
    else:
        assert service.report("../app") == body
    assert next(responses, None) is None


def test_arrival_batches_are_ordered_and_complete(spark, awkward_dir):
    batches = [
        [row.received_at for row in batch.collect()]
        for batch in arrival_batches(spark, awkward_dir, "launcher_events")
    ]
    assert sum(map(len, batches)) == len(read_records(awkward_dir, "launcher_events"))
    assert all(
        max(earlier) < min(later) for earlier, later in itertools.pairwise(batches)
    )


def test_scratch_data_is_stored_in_shared_folder(spark):
    session = spark.newSession()
    stub_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs://cluster/shared/"},
        sparkContext=session.sparkContext,
    )
    assert scratch_folder(session, "x").startswith(shared_folder(session))
    assert shared_folder(stub_session) == "hdfs://cluster/shared"
    assert b"ReliableCheckpointRDD" in materialize(session.range(3)).rdd.toDebugString()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
