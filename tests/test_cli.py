"""End-to-end CLI tests covering arguments, output files and exit codes."""

import shutil

from jobdeck import cli
from jobdeck.cli import main
from jobdeck.definitions import definition
from jobdeck.maintenance.run_history import RunHistory
from jobdeck.sources.tables import table_path
from jobdeck.streaming.runs import RunStatus
from tests.helpers import assert_matches_sql, assert_rows, run_sql


def test_list_prints_report_descriptions(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "run_outcome " in stdout and "None" not in stdout


def test_run_propagates_overrides_run_identity_and_exit_code(spark, tmp_path):
    job_file = tmp_path / "a.job"
    job_file.write_text(
        "type=sql\noutput=out\nquery=SELECT '${x}' AS x, '${hiveconf:mapred.job.name}' AS label"
    )
    assert main(["run", str(job_file)], spark) == 1
    assert main(["run", str(tmp_path / "absent.job")], spark) == 1
    assert (
        main(
            [
                "run",
                str(job_file),
                "--set",
                "hivevar.x=a=b",
                "--project",
                "p",
                "--exec-id",
                "4",
            ],
            spark,
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("a=b", "azk_p_null_4.0")])


def test_app_name_comes_from_job_file_unless_overridden_by_cli(
    spark, tmp_path, monkeypatch
):
    app_names, job_file = [], tmp_path / "a.job"
    monkeypatch.setattr(
        cli, "build_session", lambda name: app_names.append(name) or spark
    )
    job_file.write_text(
        "type=sql\nquery=SELECT 1\nrun.project=sales\nrun.flow: daily\nrun.execution 41\nrun.attempt=2"
    )
    assert (
        main(["run", str(job_file)])
        == main(["run", str(job_file), str(job_file), "--attempt", "0"])
        == 0
    )
    assert app_names == ["azk_sales_daily_41.2", "azk_sales_daily_41.0"]


def test_flow_and_backfill(spark, tmp_path):
    first_job = tmp_path / "first.job"
    second_job = tmp_path / "second.job"
    first_job.write_text(
        "type=sql\noutput=staged\nhivevar.last_day=none\nquery=SELECT '${last_day}' AS day"
    )
    second_job.write_text(
        "type=sql\ninput.staged=staged\noutput=out\nquery=SELECT upper(day) AS day FROM staged"
    )
    progress_args = ["--progress", str(tmp_path / "progress")]
    assert main(["flow", str(first_job), str(second_job), *progress_args], spark) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("NONE",)])
    assert (
        main(
            ["backfill", str(first_job), "2025-01-01", "2025-01-09", *progress_args],
            spark,
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "staged")), [("2025-01-09",)])


def test_report_exports_result_and_persists_tables(spark, samples, tmp_path):
    data_dir = samples["sf0.001"]
    output_path = str(tmp_path / "result")
    options = [
        "--data",
        data_dir,
        "--output",
        output_path,
        "--format",
        "orc",
        "--tables",
        str(tmp_path),
    ]
    assert main(["report", "run_outcome", *options], spark) == 0
    assert_matches_sql(spark.read.orc(output_path), data_dir, definition("run_outcome"))
    assert (tmp_path / "diagnostics").is_dir()


def test_stream_processes_available_data_and_exits(spark, samples, tmp_path):
    (tmp_path / "launcher_events.parquet").mkdir()
    shutil.copy(
        table_path(samples["sf0.001"], "launcher_events"),
        tmp_path / "launcher_events.parquet",
    )
    assert (
        main(
            [
                "stream",
                "run-status",
                "--data",
                str(tmp_path),
                "--state",
                str(tmp_path / "state"),
            ],
            spark,
        )
        == 0
    )
    status_df = RunStatus(spark, str(tmp_path / "state")).read()
    assert_matches_sql(status_df, samples["sf0.001"], definition("run_status_stream"))


def test_merge(spark, samples, tmp_path):
    data_dir = samples["sf0.001"]
    for table in ("runs", "launcher_events"):
        assert (
            main(
                ["merge", table, table_path(data_dir, table), f"--store={tmp_path}"],
                spark,
            )
            == 0
        )
    assert_matches_sql(
        RunHistory(spark, str(tmp_path)).read(),
        data_dir,
        definition("run_history_merge"),
    )


def test_retain_rewrites_tables_in_place(spark, awkward_dir, tmp_path):
    store_dir = str(shutil.copytree(awkward_dir, tmp_path / "store"))
    assert (
        main(
            ["retain", "--data", store_dir, "--archive", str(tmp_path / "archive")],
            spark,
        )
        == 0
    )
    for table, *_, rows_after in run_sql(awkward_dir, definition("history_retention"))[
        1
    ]:
        assert spark.read.parquet(table_path(store_dir, table)).count() == rows_after
