"""Tests for SQL job statements, variables, settings and exit codes. All passwords are dummy values."""

import logging
from datetime import date

import pytest

from jobdeck.jobs import (
    Job,
    JobError,
    RunIdentity,
    StatementError,
    backfill,
    run_job,
    run_steps,
    sql_query,
    sql_script,
)
from jobdeck.jobs.runner import split_date_range, run_together
from jobdeck.jobs.sql import split_script
from jobdeck.session import run_concurrently, scoped_settings
from jobdeck.sources.tables import table_path
from tests.helpers import assert_rows, get_physical_plan


def make_sql_job(working_dir, query, **properties):
    return Job(
        {
            "type": "sql",
            "query": query,
            "working.dir": str(working_dir),
            "warehouse.dir": "tables",
            **properties,
        }
    )


def run_scalar_query(spark, query, **options):
    return sql_query(spark, query, {}, **options).first()[0]


@pytest.mark.parametrize(
    ("script", "statements"),
    [
        ("a; b;", ["a", "b"]),
        ("select 'x;y', \"p;q\", `m;n`", ["select 'x;y', \"p;q\", `m;n`"]),
        ("a -- don't; stop\n; b /* ; */ c", ["a", "b   c"]),
        (r"select 'it\'s; fine'; b", [r"select 'it\'s; fine'", "b"]),
        ("select /*+ REBALANCE */ 1", ["select /*+ REBALANCE */ 1"]),
        (" ;; -- nothing", []),
    ],
)
def test_split_script_ignores_semicolons_in_quotes_and_comments(script, statements):
    assert split_script(script) == statements


def test_query_is_lazy_and_pushes_down_filters(spark, samples):
    tables = {"orders": table_path(samples["sf0.001"], "orders")}
    result = sql_query(
        spark,
        "SELECT o_orderkey FROM orders WHERE o_totalprice > ${floor}",
        tables,
        {"floor": "5"},
    )
    assert "GreaterThan(o_totalprice,5.0)" in get_physical_plan(result)
    assert (
        "ReadSchema: struct<o_orderkey:bigint,o_totalprice:double>"
        in get_physical_plan(result)
    )


def test_statements_share_views_variables_and_settings(spark, tmp_path):
    script = tmp_path / "script.sql"
    script.write_text(
        """
        SET hivevar:twice = ${n} * 2;  -- ${not_checked_in_comments}
        set my.label=größe;
        CREATE TEMPORARY VIEW v AS SELECT ${hivevar:twice} AS x;
        SELECT x, '${hiveconf:my.label}' FROM v
        """,
        encoding="utf-8",
    )
    assert_rows(sql_script(spark, str(script), {}, {"n": "21"}), [(42, "größe")])
    assert not spark.catalog.tableExists("v")


def test_nested_variables_resolve_in_separate_namespace_from_settings(spark):
    variables = {"path": "${root}/$1", "root": "/${hiveconf:root}"}
    assert (
        run_scalar_query(
            spark, "SELECT '${path}'", variables=variables, conf={"root": "data"}
        )
        == "/data/$1"
    )


@pytest.mark.parametrize(
    ("placeholder", "message"),
    [
        ("${nope}", "hivevar:nope is not defined"),
        ("${hiveconf:a}", "hiveconf:a is not defined"),
        ("${dangling}", "hivevar:gone is not defined"),
        ("${a}", "hivevar:a is defined through itself"),
    ],
)
def test_error_names_undefined_or_circular_variable(spark, placeholder, message):
    with pytest.raises(StatementError, match=message):
        sql_query(
            spark,
            f"SELECT '{placeholder}'",
            {},
            {"a": "${b}", "b": "${a}", "dangling": "${gone}"},
        )


def test_query_parameters_are_bound_not_interpolated(spark):
    assert (
        run_scalar_query(spark, "SELECT :text", args={"text": "'; DROP TABLE t; ${x}"})
        == "'; DROP TABLE t; ${x}"
    )


def test_rejects_sql_without_statements(spark):
    with pytest.raises(JobError, match="no statement"):
        sql_query(spark, " -- nothing", {})


def test_failed_job_does_not_leak_settings(spark, tmp_path):
    original_conf = spark.conf.getAll
    ansi_props = {
        "hiveconf.spark.sql.ansi.enabled": "true",
        "hiveconf.spark.sql.session.timeZone": "+09:00",
    }
    assert not run_job(
        spark, make_sql_job(tmp_path, "SELECT CAST('x' AS INT)", **ansi_props)
    ).succeeded
    assert run_scalar_query(spark, "SELECT CAST('x' AS INT)") is None
    assert spark.conf.getAll == original_conf


def test_job_inherits_tuning_settings_but_not_semantic_settings(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "13", "spark.sql.caseSensitive": "true"}
    ):
        assert (
            run_scalar_query(
                spark,
                "SELECT X FROM (SELECT ${hiveconf:spark.sql.shuffle.partitions} AS x)",
            )
            == 13
        )


def test_no_op_settings_warn_without_failing(spark, caplog):
    conf = {
        "hive.exec.parallel": "true",
        "spark.executor.memory": "9g",
        "spark.sql.warehouse.dir": "/elsewhere",
    }
    assert (
        run_scalar_query(
            spark,
            "SET mapreduce.job.reduces=4; SELECT ${hiveconf:mapreduce.job.reduces}",
            conf=conf,
        )
        == 4
    )
    warned_keys = [
        message.split()[0] for message in caplog.messages if "no effect" in message
    ]
    assert warned_keys == [*conf, "mapreduce.job.reduces"]


def test_unused_jdbc_connection_warns_without_failing(spark, caplog):
    assert run_job(
        spark, Job({"type": "sql", "query": "SELECT 1", "db.url": "jdbc:none://host"})
    ).succeeded
    assert "db.url has no effect" in caplog.text


@pytest.mark.parametrize(
    ("properties", "message"),
    [
        ({"type": "sql", "query": "", "script": ""}, "neither"),
        ({"type": "sql", "query": "SELECT 1", "script": "a.sql"}, "both"),
        ({"type": "sql", "script": "/no/such.sql"}, "such.sql"),
        (
            {
                "type": "sql",
                "query": "SELECT 1",
                "output": "/unused",
                "params.--outputformat": "xml",
            },
            "unknown format",
        ),
        ({"type": "command"}, "type must be"),
    ],
)
def test_rejects_invalid_job_config(spark, properties, message):
    result = run_job(spark, Job(properties))
    assert result.exit_code != 0 and message in result.diagnostics


def test_script_stops_at_first_error_without_rollback(spark, tmp_path):
    script = """
        CREATE TABLE a USING parquet AS SELECT 1;
        SELECT raise_error('no') FROM a;
        CREATE TABLE b USING parquet AS SELECT 2"""
    result = run_job(spark, make_sql_job(tmp_path, script))
    assert (result.exit_code, result.failed_statement) == (1, 2)
    assert [table.name for table in (tmp_path / "tables").iterdir()] == ["a"]


def test_insert_overwrite_uses_dynamic_partition_overwrite(spark, tmp_path):
    create_sql = "CREATE TABLE t USING parquet PARTITIONED BY (p) AS SELECT * FROM VALUES (1, 'a'), (2, 'b') AS v(x, p)"
    run_job(spark, make_sql_job(tmp_path, create_sql)).check()
    overwrite_job = make_sql_job(
        tmp_path,
        "INSERT OVERWRITE t PARTITION (p) SELECT 9, 'b'; SELECT * FROM t",
        output="out",
    )
    for _ in range(2):
        run_job(spark, overwrite_job).check()
        assert_rows(spark.read.parquet(str(tmp_path / "out")), [(1, "a"), (9, "b")])


def test_job_file_exports_tsv_with_run_label(spark, tmp_path):
    job_dir = tmp_path / "it's a folder"
    job_dir.mkdir()
    (job_dir / "people.csv").write_text("name\nAda\n")
    (job_dir / "greet.job").write_text(
        "type: sql\ninput.people = people.csv\noutput = out\nwarehouse.dir = tables\nparams.--outputformat\\=tsv2\n"
        "params.--showHeader = false\nquery = SELECT name, \\\n  '${hiveconf:mapred.job.name}' FROM people"
    )
    job = Job.load(spark, str(job_dir / "greet.job"), RunIdentity(None, "f", 7))
    assert run_job(spark, job.attempt(2)).exit_code == 0
    assert [part.read_text() for part in (job_dir / "out").glob("part-*")] == [
        "Ada\tazk_null_f_7.2\n"
    ]
    assert spark.sparkContext.getLocalProperty("spark.job.description") is None


def test_loading_job_file_triggers_no_spark_jobs(spark, tmp_path):
    (tmp_path / "local.job").write_text("type = sql")

    def load_job_type():
        spark.sparkContext.setJobGroup("loading", "")
        return Job.load(spark, str(tmp_path / "local.job")).get("type")

    assert run_concurrently(spark, load_job_type) == ["sql"]
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("loading") == []


def test_rejects_malformed_job_file(spark, tmp_path):
    (tmp_path / "broken.job").write_text("query = \\u12")
    with pytest.raises(JobError, match="four hex digits"):
        Job.load(spark, str(tmp_path / "broken.job"))


def test_passwords_do_not_leak_into_reprs_logs_or_output(
    spark, tmp_path, caplog, capfd
):
    caplog.set_level(logging.INFO)
    secrets = {
        "passowrd": "madeup1",
        "db.url": "jdbc:none://host;password=madeup2",
        "db.table.t": "t",
    }
    jobs = [
        make_sql_job(tmp_path, "SELECT * FROM t", **secrets),
        make_sql_job(tmp_path, "SELECT ${password}", **{"hivevar.password": "madeup3"}),
    ]
    results = [run_job(spark, job) for job in jobs]
    assert not any(result.succeeded for result in results)
    assert "madeup" not in f"{jobs} {results} {caplog.text} {capfd.readouterr()}"


def test_steps_stop_on_failure_and_resume_after_last_success(spark, tmp_path):
    def make_step(value):
        return make_sql_job(
            tmp_path,
            f"CREATE TABLE IF NOT EXISTS t (x INT) USING parquet; INSERT INTO t SELECT {value}",
        )

    progress_path = str(tmp_path / "progress")
    assert not run_steps(
        spark,
        {"a/1": make_step(1), "b": make_step("oops"), "c": make_step(3)},
        progress_path,
    ).succeeded
    assert_rows(spark.read.parquet(str(tmp_path / "tables/t")), [(1,)])
    assert run_steps(
        spark,
        {"a/1": make_step(1), "b": make_step(2), "c": make_step(3)},
        progress_path,
    ).succeeded
    assert_rows(spark.read.parquet(str(tmp_path / "tables/t")), [(1,), (2,), (3,)])


def test_backfill_skips_completed_ranges(spark, tmp_path):
    script = "CREATE TABLE IF NOT EXISTS t (x STRING) USING parquet; INSERT INTO t SELECT '${first_day} ${last_day}'"
    ranges = split_date_range(date(2025, 2, 27), date(2025, 3, 1), 2)
    for requested_ranges in (ranges[:1], ranges):
        backfill(
            spark,
            make_sql_job(tmp_path, script),
            requested_ranges,
            str(tmp_path / "progress"),
        ).check()
    assert_rows(
        spark.read.parquet(str(tmp_path / "tables/t")),
        [("2025-02-27 2025-02-28",), ("2025-03-01 2025-03-01",)],
    )


def test_concurrent_jobs_have_isolated_identity_variables_and_views(spark, tmp_path):
    script = "CREATE TEMPORARY VIEW v AS SELECT '${x}' AS x, '${hiveconf:mapred.job.name}' AS label; SELECT * FROM v"
    base_props = {
        "run.project": "p",
        "run.execution": "7",
        "hiveconf.mapred.job.name": "mine",
    }
    jobs = [
        make_sql_job(
            tmp_path,
            script,
            output=x,
            **base_props,
            **{"hivevar.x": x, "run.attempt": x},
        )
        for x in "012"
    ]
    results = run_together(spark, [*jobs, make_sql_job(tmp_path, script)])
    assert [result.exit_code for result in results] == [0, 0, 0, 1]
    for x in "012":
        assert_rows(spark.read.parquet(str(tmp_path / x)), [(x, f"azk_p_null_7.{x}")])


def test_client_flags_control_continue_on_error_and_result_format(spark, tmp_path):
    def run_with_flags(*flags):
        properties = {
            f"params.--{flag}": ""
            for flag in ("outputformat=csv2", "showHeader=false", *flags)
        }
        script = "SELECT 1, string(NULL); SELECT oops; SELECT 3; SELECT raise_error('late') IS NULL"
        result = run_job(
            spark,
            make_sql_job(tmp_path, script, **properties, **{"results.dir": "all"}),
        )
        outputs = {
            part.parent.name: text
            for part in tmp_path.glob("all/*/part-*")
            if (text := part.read_text())
        }
        return result.exit_code, result.failed_statements, outputs

    assert run_with_flags("force", "nullemptystring=false") == (
        1,
        (2, 4),
        {"1": "1,NULL\n", "3": "3\n"},
    )
    assert run_with_flags("force=false", "nullemptystring=true") == (
        1,
        (2,),
        {"1": "1,\n"},
    )


@pytest.mark.parametrize(
    ("properties", "ignored"),
    [
        ({"output": "out", "params.--outputformat": "tsv2"}, ["--sparkle"]),
        ({"output": "out"}, ["--showHeader", "--sparkle"]),
        (
            {"params.--outputformat": "tsv2"},
            ["--outputformat", "--showHeader", "--sparkle"],
        ),
    ],
)
def test_logs_each_ignored_client_flag(spark, tmp_path, caplog, properties, ignored):
    flags = {
        "params.--sparkle=madeup": "",
        "params.--showHeader": "false",
        "params.--force": "",
    }
    run_job(spark, make_sql_job(tmp_path, "SELECT 1", **flags, **properties)).check()
    assert [
        message.split()[3] for message in caplog.messages if "client flag" in message
    ] == ignored


def test_create_or_replace_does_not_drop_existing_managed_table(spark, tmp_path):
    script = "CREATE OR REPLACE TABLE t USING parquet AS SELECT 1; CREATE OR REPLACE TABLE t USING parquet AS FROM t"
    result = run_job(spark, make_sql_job(tmp_path, script))
    assert result.failed_statement == 2 and "drop it first" in result.diagnostics
    assert_rows(spark.read.parquet(str(tmp_path / "tables/t")), [(1,)])
