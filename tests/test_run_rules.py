"""Test per-run rules against hand-computed results, and verify the tables published from them."""

import pytest
from pyspark.sql import functions as F

from jobdeck.config import queries as config
from jobdeck.config.admission import invalid_sql_runs, memory_limit_audit
from jobdeck.config.settings import effective_props, build_namespace_maps
from jobdeck.functions.log_lines import parse_header_timestamp
from jobdeck.functions.values import parse_memory_bytes
from jobdeck.history import queries as history
from jobdeck.history.launcher import app_id_drift, launcher_status
from jobdeck.history.outcomes import publish_outcomes
from jobdeck.history.reports import app_report_scan
from jobdeck.history.resources import run_label
from tests.helpers import assert_rows, at, list_data_files, event, make_df, report, run

# (terminal state, report status) -> (success, strict success, conflict, has diagnostics)
EXPECTED_VERDICTS = {
    ("FINISHED", "SUCCEEDED"): (True, True, False, False),
    ("FINISHED", "FAILED"): (True, False, True, True),
    ("FINISHED", "UNDEFINED"): (True, False, True, True),
    ("FINISHED", None): (True, True, False, False),
    ("KILLED", "SUCCEEDED"): (True, True, True, False),
    ("FAILED", "FAILED"): (False, False, False, True),
    ("FAILED", "succeeded"): (False, False, False, True),
    ("LOST", None): (False, False, False, False),
    (None, "SUCCEEDED"): (None, None, False, False),
    (None, "FAILED"): (None, None, False, False),
}


def test_publishes_verdicts_diagnostics_and_malformed_reports(spark, tmp_path):
    events = []
    reports = [("0", "<html>", 2, at())] * 2
    verdicts = []
    diagnostics = []
    for run_id, ((state, status), (*verdict, has_diagnostics)) in enumerate(
        EXPECTED_VERDICTS.items()
    ):
        events += [
            event(run_id, 1, "info", "RUNNING", str(run_id)),
            event(run_id, 2, "state", state or "RUNNING"),
        ]
        reports.append(report(str(run_id), 1, status, " why "))
        verdicts.append((run_id, str(run_id), state, status, *verdict))
        diagnostics += [(run_id, status, " why ")] if has_diagnostics else []
    for _ in range(2):
        published = publish_outcomes(
            make_df(spark, "launcher_events", events),
            make_df(spark, "app_reports_raw", reports),
            str(tmp_path),
        )
    assert_rows(published, verdicts)
    assert_rows(spark.read.parquet(str(tmp_path / "diagnostics")), diagnostics)
    assert_rows(
        spark.read.parquet(str(tmp_path / "malformed_reports")),
        [("0", 2, at(), "<html>")],
    )


def test_launcher_status_uses_first_info_app_id_and_first_terminal_state(spark):
    callbacks = {
        1: [
            ("info", "FAILED", None),
            ("info", "RUNNING", ""),
            ("info", "RUNNING", "A"),
        ],
        2: [("info", "RUNNING", app_id) for app_id in "ABBA"],
        3: [
            ("state", "KILLED", "A"),
            ("info", "RUNNING", "B"),
            ("state", "FINISHED", "B"),
        ],
        4: [("state", "SUBMITTED", "A")],
    }
    rows = [
        event(run_id, seq, *payload, hours=-seq)
        for run_id, payloads in callbacks.items()
        for seq, payload in enumerate(payloads, 1)
    ]
    events = make_df(spark, "launcher_events", rows[::-1] * 2)
    assert_rows(
        launcher_status(events),
        [(1, "A", None), (2, "A", None), (3, "B", "KILLED"), (4, None, None)],
    )
    assert_rows(app_id_drift(events), [(2, 2, "A", "B"), (2, 3, "A", "B")])


def test_report_body_must_be_single_valid_json_object(spark):
    # Synthetic report bodies. Each malformed one has a defect that lenient parsers accept.
    malformed = [
        "{} {}",
        "{},{}",
        "{}]",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":"\\q"}',
        "{a:1}",
        "{}//",
        '"{}"',
    ]
    well_formed = [
        "{}",
        " \r\n\t{ } ",
        '{"a":{"appState":"nested"},"appstate":"other case","appState":null}',
    ]
    scanned = app_report_scan(
        make_df(
            spark,
            "app_reports_raw",
            [(body, body, 1, at()) for body in malformed + well_formed],
        )
    )
    assert_rows(
        scanned,
        [
            (body, 1, None, None, None, body in malformed)
            for body in malformed + well_formed
        ],
    )


def test_sql_run_requires_exactly_one_source(spark):
    sources = {
        1: {"query": "q"},
        2: {"script": "", "query": " "},
        3: {"script": "s", "query": "q"},
        4: {"query": ""},
        5: {},
    }
    props = make_df(
        spark,
        "run_props",
        [
            (run_id, *pair)
            for run_id, settings in sources.items()
            for pair in settings.items()
        ],
    )
    runs = make_df(spark, "runs", [*map(run, sources), run(6, job_type="spark")])
    assert_rows(
        invalid_sql_runs(runs, props), [(3, "both"), (4, "neither"), (5, "neither")]
    )


def test_parses_memory_sizes(spark):
    sizes = {
        "0": 0,
        "1k": 1024,
        "0" * 30 + "2M": 2 << 20,
        "8589934591G": 2**63 - 2**30,
        str(2**63 - 1): 2**63 - 1,
    }
    sizes |= dict.fromkeys(
        [
            "8589934592G",
            str(2**63),
            "",
            "G",
            "1T",
            "1GB",
            "-1",
            "+1",
            "1 ",
            "1\n",
            "\u0661",
            "1\u212a",
        ]
    )
    assert_rows(
        make_df(spark, "size STRING", zip(sizes)).select(
            "size", parse_memory_bytes("size")
        ),
        sizes.items(),
    )


def test_heap_limits(spark):
    props = [
        (1, "Xmx", "2048M"),
        (2, "Xms", "2G"),
        (2, "Xmx", "3G"),
        (3, "Xmx", "4G"),
        (4, "Xms", "2G"),
        (4, "Xmx", ""),
    ]
    result = memory_limit_audit(
        make_df(
            spark, "runs", [run(1), run(2), run(3, cluster_id="unlimited"), run(4)]
        ),
        make_df(spark, "run_props", props),
        make_df(spark, "memory_limits", [("c", "1G", "2G")]),
    )
    assert_rows(
        result.select("run_id", "verdict"),
        [(1, "ok"), (2, "xms_exceeded"), (3, "ok"), (4, "unparseable")],
    )


def test_props_fall_back_from_job_to_system_to_default(spark):
    props = make_df(spark, "run_props", [(1, "x", "a"), (1, "y", "")])
    fallbacks = make_df(
        spark,
        "prop_fallbacks",
        [("sql", "x", "b", "c"), ("sql", "y", "b", "c"), ("sql", "z", "", "c")],
    )
    expected = [(1, "x", "a", "job"), (1, "y", "b", "system"), (1, "z", "c", "default")]
    assert_rows(
        effective_props(make_df(spark, "runs", [run(1)]), props, fallbacks), expected
    )


def test_groups_props_into_namespace_maps(spark):
    props = {
        "hiveconf.a.b": "1",
        "hiveconf.": "2",
        "params.--silent": "",
        "HiveVar.x": "1",
        "hiveconfig.x": "1",
        "hivevar": "1",
    }
    maps = build_namespace_maps(
        make_df(spark, "run_props", [(1, *pair) for pair in props.items()] * 2)
    ).collect()
    assert {row.namespace: row.settings for row in maps} == {
        "hiveconf": {"": "2", "a.b": "1"},
        "params": {"--silent": ""},
    }


def test_run_label_formats_missing_fields_as_null(spark):
    assert_rows(
        run_label(make_df(spark, "runs", [run(1, project=None, exec_id=7)])),
        [(1, "azk_null_f_7.0")],
    )


def test_log_header_requires_valid_timestamp(spark):
    invalid_timestamps = [
        "2025-02-29 00:00:00.000",
        "2025-01-01 24:00:00.000",
        "2025-01-01 23:59:60.000",
        "0000-01-01 00:00:00.000",
    ]
    lines = make_df(
        spark,
        "line STRING",
        [
            (f"{time} INFO x",)
            for time in [*invalid_timestamps, "2025-03-09 02:30:00.001"]
        ],
    )
    assert_rows(
        lines.select(parse_header_timestamp("line").alias("time")).dropna(),
        [(at(hours=1, milliseconds=1),)],
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (
            config.sql_run_admission,
            {
                "admitted_runs": "decision = 'admitted'",
                "refused_runs": "decision != 'admitted'",
            },
        ),
        (
            config.spark_launch_specs,
            {"launchable_runs": "launchable", "incomplete_runs": "NOT launchable"},
        ),
        (
            config.job_file_ingest,
            {"job_properties": "NOT rejected", "rejected_job_files": "rejected"},
        ),
        (config.job_config_history, {"job_config_history": "true"}),
        (
            history.job_log_ingest,
            {"log_entries": "true", "log_entries/log_day=undated": "logged_at IS NULL"},
        ),
        (history.log_password_redaction, {"redacted_logs": "true"}),
    ],
)
def test_rerun_overwrites_published_tables(
    spark, samples, awkward_dir, tmp_path, job, tables
):
    job(spark, samples["sf0.001"], str(tmp_path))
    previous_files = list_data_files(tmp_path)
    result = job(spark, awkward_dir, str(tmp_path))
    assert not previous_files & list_data_files(tmp_path)
    for table, condition in tables.items():
        assert (
            spark.read.parquet(str(tmp_path / table)).count()
            == result.filter(F.expr(condition)).count()
            > 0
        )
