"""Tests that task size stays bounded as data grows and that large tables are not scanned or shuffled redundantly."""

import random
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from jobdeck.config.changes import (
    config_change_before_failure,
    job_config_history,
    run_overrides,
)
from jobdeck.history.logs import redact_passwords
from jobdeck.maintenance.retention import apply_retention
from jobdeck.operators.skew import (
    MIN_BLOCK_ROWS_SETTING,
    TASK_BYTES_SETTING,
    Probe,
    profile_rows,
    measure_bytes,
)
from jobdeck.session import scoped_settings
from jobdeck.sources.tables import read_table
from tests.helpers import assert_rows, at, make_df, run, write_tables

SMALL_TASK_SETTINGS = {
    TASK_BYTES_SETTING: "20000",
    MIN_BLOCK_ROWS_SETTING: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with scoped_settings(spark, SMALL_TASK_SETTINGS):
        yield


def get_max_partition_rows(df):
    return (
        df.select(F.spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def collect_stages(spark, action):
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, []
        )
        return (stages.apply(index) for index in range(stages.size()))

    spark.range(1).count()
    baseline_stage_id = next(iter_stages_newest_first()).stageId()
    action()
    return list(
        takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_newest_first(),
        )
    )


def measure_shuffle_bytes(spark, action):
    return sum(stage.shuffleWriteBytes() for stage in collect_stages(spark, action))


def count_input_records(spark, action):
    return sum(stage.inputRecords() for stage in collect_stages(spark, action))


def generate_log_lines(run_ids, lines_per_run):
    """Generate 1,000-character log lines, randomized so that shuffle compression cannot shrink them."""
    rng = random.Random(1)
    return [
        (run_id, line_no, rng.randbytes(500).hex())
        for run_id in run_ids
        for line_no in range(lines_per_run)
    ]


def test_overrides_keep_partitions_small_when_many_runs_share_large_file(spark):
    runs = make_df(spark, "runs", [run(run_id) for run_id in range(100)])
    props = make_df(
        spark,
        "run_props",
        [(run_id, "k0", "v") for run_id in range(100)] + [(0, "k0", "v")] * 900,
    )
    files = make_df(
        spark,
        "job_files",
        [(1, "p", "f", "j", at(), "\n".join(f"k{key}=v" for key in range(150)))],
    )
    result = run_overrides(runs, props, files)
    assert_rows(
        result,
        [
            (run_id, f"k{key}", 1, "removed", "v", None)
            for run_id in range(100)
            for key in range(1, 150)
        ],
    )
    assert get_max_partition_rows(result) < 1000


def test_overrides_shuffle_properties_matching_job_file_once(spark):
    texts = [text for *_, text in generate_log_lines([1], 300)]
    runs = make_df(spark, "runs", [run(n, job_id=f"j{n}") for n in range(len(texts))])
    props = make_df(
        spark, "run_props", [(n, "k", text) for n, text in enumerate(texts)]
    )
    files = make_df(
        spark,
        "job_files",
        [(n, "p", "f", f"j{n}", at(), "k=${flow.day}") for n in range(len(texts))],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: assert_rows(run_overrides(runs, props, files), [])
    )
    assert 0.5 < shuffle_bytes / (1000 * len(texts)) < 2


@pytest.mark.parametrize("block_rows", ["2", "50"])
def test_overrides_handle_nulls_duplicate_ids_and_missing_job_files(spark, block_rows):
    jobs = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, "a"),
        (2, "no id"),
        (3, "no file"),
        (4, "a"),
        (None, "a"),
    ]
    runs = make_df(
        spark,
        "runs",
        [run(run_id, job_id=job) for run_id, job in [*jobs, (5, "empty"), (6, None)]],
    )
    bodies = [
        (10, "a", "x=1\ny=2"),
        (11, "b", "y=3\nz=4"),
        (None, "no id", "x=1"),
        (12, "empty", ""),
    ]
    files = make_df(
        spark,
        "job_files",
        [(file_id, "p", "f", job, at(), body) for file_id, job, body in bodies],
    )
    props = [(run_id, "x", "1") for run_id in (1, 1, 2, 3, 5, 6, 9, None)]
    props += [(1, "y", "2"), (2, "y", None), (2, None, "v"), (5, "x", "0")]
    expected = [
        (1, "x", 11, "added", None, "1"),
        (1, "y", 11, "changed", "3", "2"),
        (1, "z", 11, "removed", "4", None),
        (2, "y", 10, "removed", "2", None),
        (2, "x", None, "added", None, "1"),
        (2, "y", None, "added", None, None),
        (5, "x", 12, "added", None, "1"),
    ]
    with scoped_settings(spark, {MIN_BLOCK_ROWS_SETTING: block_rows}):
        assert_rows(
            run_overrides(runs, make_df(spark, "run_props", props), files), expected
        )


def test_config_change_before_failure_keeps_partitions_small_with_many_properties(
    spark,
):
    run_outcomes = make_df(spark, "runs", [run(1), run(2)]).withColumn(
        "failed", F.col("run_id") == 2
    )
    props = make_df(
        spark,
        "run_props",
        [
            (run_id, f"k{key}", f"v{run_id}")
            for run_id in (1, 2)
            for key in range(10_000)
        ],
    )
    result = config_change_before_failure(run_outcomes, props)
    assert_rows(result, [(2, f"k{key}", 1, "v1", "v2") for key in range(10_000)])
    assert get_max_partition_rows(result) < 1000


def test_config_history_does_not_shuffle_job_names_per_property(spark):
    names = [name for *_, name in generate_log_lines([1], 100)]
    runs = make_df(
        spark, "runs", [run(run_id, job_id=name) for run_id, name in enumerate(names)]
    )
    props = make_df(
        spark,
        "run_props",
        [(run_id, f"k{key}", "v") for run_id in range(100) for key in range(20)],
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job_config_history(runs, props).collect())
        / (1000 * len(names))
        < 8
    )


def test_config_history_shuffles_current_values_at_most_three_times(spark):
    props = [
        (run_id, f"k{key}", text)
        for run_id, key, text in generate_log_lines(range(50), 10)
    ]
    runs = make_df(
        spark, "runs", [run(run_id, job_id=f"j{run_id}") for run_id in range(50)]
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: job_config_history(runs, make_df(spark, "run_props", props)).collect(),
    )
    assert shuffle_bytes / (1000 * len(props)) < 3.6


def test_config_history_tracks_validity_periods_across_many_runs(spark):
    runs = make_df(
        spark,
        "runs",
        [run(run_id, started_at=at(hours=run_id)) for run_id in range(320)],
    )
    bounds = [0, 1, 63, 64, 65, 192, 256, 320]
    periods = list(zip(bounds, bounds[1:]))
    props = [
        (run_id, "k", f"v{n % 2}")
        for n, period in enumerate(periods)
        for run_id in range(*period)
    ]
    expected = [
        (
            start,
            "k",
            "p",
            "f",
            "j",
            f"v{n % 2}",
            at(hours=start),
            at(hours=end) if end < 320 else None,
            end - start,
        )
        for n, (start, end) in enumerate(periods)
    ]
    assert_rows(job_config_history(runs, make_df(spark, "run_props", props)), expected)


def test_config_history_handles_nulls_duplicate_ids_and_conflicting_values(spark):
    base_runs = [
        run(1, started_at=None),
        run(2),
        run(2),
        run(3, started_at=at(days=1)),
        run(4, started_at=at(days=2)),
    ]
    runs = [{**record, "project": None} for record in base_runs] + [
        run(4, started_at=at(days=2)),
        run(None),
    ]
    props = [(run_id, "k", None) for run_id in (1, 2, 2, None)] + [
        (2, None, "v"),
        (4, "k", ""),
        (4, "k", "v"),
    ]
    expected = [
        (1, "k", None, "f", "j", None, None, at(days=2), 3),
        *[
            (4, "k", project, "f", "j", value, at(days=2), None, 1)
            for project in (None, "p")
            for value in ("", "v")
        ],
    ]
    assert_rows(
        job_config_history(
            make_df(spark, "runs", runs), make_df(spark, "run_props", props)
        ),
        expected,
    )


def write_tables_with_first_run_expired(data_dir, lines):
    runs = [run(1, ended_at=at()), run(2, exec_id=2, started_at=at(days=40))]
    return write_tables(
        data_dir, runs=runs, run_props=[], launcher_events=[], job_logs=lines
    )


def test_retention_shuffles_each_row_once(spark, tmp_path):
    lines = generate_log_lines([1, 2, 3], 200)
    data_dir = write_tables_with_first_run_expired(tmp_path / "store", lines)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: apply_retention(spark, data_dir, str(tmp_path / "archive"))
    )
    assert 0.5 < shuffle_bytes / (1000 * len(lines)) < 1.3
    assert_rows(read_table(spark, data_dir, "job_logs"), lines[200:])


def test_retention_scans_table_only_to_plan_mark_archive_and_rewrite(spark, tmp_path):
    lines = [
        (run_id, line_no, "text") for run_id in (1, 2, 3) for line_no in range(1000)
    ]
    data_dir = write_tables_with_first_run_expired(tmp_path / "store", lines)
    assert (
        2
        < count_input_records(
            spark, lambda: apply_retention(spark, data_dir, str(tmp_path / "archive"))
        )
        / len(lines)
        < 4.1
    )


def test_retention_counts_null_keys_duplicate_runs_and_empty_tables(spark, tmp_path):
    recent_run = run(2, exec_id=2, started_at=at(days=40))
    runs = [
        run(1, ended_at=at()),
        recent_run,
        recent_run,
        run(3, exec_id=None, ended_at=at()),
    ]
    props = [(None, None, None)] * 200 + [
        (1, None, "v"),
        (2, "k", None),
        (2, "k", ""),
        (9, "k", "v"),
    ]
    data_dir = write_tables(
        tmp_path / "store",
        runs=runs,
        run_props=props,
        launcher_events=[],
        job_logs=[(3, None, None)],
    )
    counts = [
        ("runs", 4, 2, 1, 1),
        ("run_props", 204, 1, 199, 4),
        ("job_logs", 1, 1, 0, 0),
    ]
    assert_rows(
        apply_retention(spark, data_dir, str(tmp_path / "archive")),
        [*counts, ("launcher_events", 0, 0, 0, 0)],
    )
    assert_rows(
        read_table(spark, data_dir, "run_props"), {row for row in props if row[0] != 1}
    )


def test_profile_is_compact_and_reports_exact_size_and_hot_keys(spark):
    key = F.when(F.expr("id % 4 = 0"), -1).when(F.expr("id % 4 > 1"), F.col("id"))
    df = spark.range(100_000).select(
        key.alias("key"), F.expr("if(id = 7, repeat('x', 99999), null) AS text")
    )
    with scoped_settings(spark, {MIN_BLOCK_ROWS_SETTING: "5000"}):
        profile = profile_rows(df, ["key"])
        assert profile.count() < 1000
        assert measure_bytes(profile) == measure_bytes(df)
        assert_rows(
            Probe.of(df, digest=profile).hot_keys(["key"]).select("key"),
            [(-1,), (None,)],
        )


def test_retention_archives_all_copies_of_heavily_duplicated_rows(spark, tmp_path):
    expired = [(1, 1, "again")] * 1001 + [(1, 2, None)] * 50
    retained = [(2, 1, "a"), (2, 1, "b"), (None, None, None)]
    data_dir = write_tables_with_first_run_expired(
        tmp_path / "store", expired + retained * 300
    )
    archive_dir = str(tmp_path / "archive")
    summary = apply_retention(spark, data_dir, archive_dir)
    assert_rows(
        summary.where("table_name = 'job_logs'"), [("job_logs", 1951, 1051, 897, 3)]
    )
    assert_rows(spark.read.parquet(f"{archive_dir}/job_logs.parquet"), expired)
    assert_rows(spark.read.parquet(f"{data_dir}/job_logs.parquet"), retained)


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_redaction_shuffles_skewed_logs_once_into_small_partitions(
    spark, broadcast_limit
):
    # The passwords are dummy values.
    props = make_df(spark, "run_props", [(1, "password", "not-real")])
    password_lines = [
        (1, -1, "uses not-real"),
        (None, -1, "password=one"),
        (None, -1, "password=two"),
    ]
    lines = generate_log_lines([1], 1500) + generate_log_lines(range(2, 52), 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        MIN_BLOCK_ROWS_SETTING: "10",
    }
    with scoped_settings(spark, settings):
        result = redact_passwords(
            make_df(spark, "job_logs", lines + lines[:20] + password_lines), props
        )
        assert (
            0.5
            < measure_shuffle_bytes(spark, result.collect) / (1000 * len(lines))
            < 1.3
        )
        assert get_max_partition_rows(result) < 150
        redacted_lines = [(1, -1, "uses ***", True), (None, -1, "password=***", True)]
        assert_rows(result, [(*line, False) for line in lines] + redacted_lines)
