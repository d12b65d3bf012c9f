"""Test that the models beat simple baselines on held-out data, avoid data leakage and handle limited training data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from jobdeck.functions.runs import JOB_KEY_COLUMNS
from jobdeck.learning import queries as learning
from jobdeck.learning.cluster_load import forecast_last_week
from jobdeck.learning.diagnostics import classify_causes, cluster_failures
from jobdeck.learning.log_anomalies import log_anomaly_scores
from jobdeck.learning.run_forecasts import (
    predict_durations,
    predict_failures,
    compute_prior_run_stats,
)
from jobdeck.sources.tables import read_tables
from tests.helpers import (
    assert_rows,
    at,
    make_failure_report,
    make_df,
    read_records,
    run,
)


def compute_auc(positives, negatives):
    negatives = sorted(negatives)
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def read_failure_causes(data_dir):
    return {
        label["app_id"]: label["cause"]
        for label in read_records(data_dir, "failure_labels")
    }


def test_failure_prediction_meets_auc_threshold_on_held_out_runs(
    spark, samples, tmp_path
):
    scored = learning.failure_prediction(
        spark, samples["sf0.1"], str(tmp_path)
    ).collect()
    runs = read_records(samples["sf0.1"], "runs")
    cutoff = max(record["started_at"] for record in runs) - timedelta(days=14)
    assert sorted(row.run_id for row in scored) == sorted(
        record["run_id"] for record in runs if record["started_at"] >= cutoff
    )
    positives, negatives = (
        [row.probability for row in scored if row.failed is label]
        for label in (True, False)
    )
    assert compute_auc(positives, negatives) >= 0.7
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_duration_prediction_beats_median_baseline(spark, samples):
    scored = [
        row
        for row in learning.duration_prediction(spark, samples["sf0.1"]).collect()
        if row.actual_seconds
    ]
    median = statistics.median(row.actual_seconds for row in scored)
    error = statistics.mean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in scored
    )
    assert error <= 0.7 * statistics.mean(
        abs(math.log(median / row.actual_seconds)) for row in scored
    )


def test_prior_run_stats_include_only_previously_completed_runs(spark, tiny_blocks):
    runs = [
        run(1, started_at=at(hours=0), ended_at=at(hours=2)),
        run(2, started_at=at(hours=1), ended_at=None),
        run(4, started_at=at(hours=2), ended_at=at(hours=9)),
        run(8, started_at=at(hours=4), ended_at=at(hours=3)),
        run(16, started_at=at(hours=5), ended_at=at(hours=6)),
    ]
    labelled = make_df(spark, "runs", runs).withColumn("label", F.col("run_id"))
    expected = [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (4, 0, 0, None),
        (8, 1, 1, 1),
        (16, 2, 9, 8),
    ]
    assert_rows(compute_prior_run_stats(labelled, JOB_KEY_COLUMNS, "job"), expected)


def test_duration_prediction_does_not_leak_own_end_time(spark, awkward_dir, tmp_path):
    runs, props = read_tables(spark, awkward_dir, "runs", "run_props")
    is_last = F.col("run_id") == runs.agg(F.max_by("run_id", "started_at")).first()[0]

    def predict_last_run(end_time_expr):
        modified_runs = runs.withColumn(
            "ended_at",
            F.when(is_last, F.expr(end_time_expr)).otherwise(F.col("ended_at")),
        )
        return (
            predict_durations(modified_runs, props, str(tmp_path))
            .filter(is_last)
            .first()
            .predicted_seconds
        )

    assert predict_last_run("started_at - INTERVAL 1 HOUR") == pytest.approx(
        predict_last_run("started_at + INTERVAL 9 DAYS")
    )


@pytest.mark.parametrize("old_runs", [0, 1, 3])
@pytest.mark.parametrize("failed", [False, True])
def test_predictions_handle_limited_or_single_class_history(
    spark, tmp_path, old_runs, failed
):
    history = [
        run(i, started_at=at(days=i), ended_at=at(days=i, hours=1))
        for i in range(old_runs)
    ]
    runs = make_df(
        spark,
        "runs",
        [*history, run(99, job_id="unseen", project=None, started_at=at(days=50))],
    )
    props = make_df(spark, "run_props", [])
    [risk] = predict_failures(
        runs.withColumn("failed", F.lit(failed)), props, str(tmp_path / "risk")
    ).collect()
    [duration] = predict_durations(runs, props, str(tmp_path / "length")).collect()
    assert 0 <= risk.probability <= 1
    assert 0 < duration.predicted_seconds < math.inf


def test_predicted_causes_match_held_out_labels(spark, samples, tmp_path):
    labels = read_failure_causes(samples["sf0.1"])
    rows = learning.failure_cause_classifier(
        spark, samples["sf0.1"], str(tmp_path)
    ).collect()
    assert all(
        (row.split == "unlabelled") == (row.app_id not in labels) for row in rows
    )
    matches = [
        row.predicted_cause == labels[row.app_id] for row in rows if row.split == "test"
    ]
    assert statistics.mean(matches) >= 0.8
    assert_rows(
        spark.read.parquet(str(tmp_path / "accuracy")),
        [(len(matches), statistics.mean(matches))],
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    reports = make_df(
        spark,
        "app_reports_raw",
        [
            make_failure_report("old", "heap full"),
            make_failure_report("new", "no route", days=30),
        ],
    )

    def classify(*labels):
        return classify_causes(
            reports, make_df(spark, "failure_labels", labels), str(tmp_path)
        )

    assert_rows(
        classify(("new", "network")),
        [("old", "unlabelled", None), ("new", "test", None)],
    )
    assert_rows(
        classify(("old", "memory"), ("new", "network")),
        [("old", "train", "memory"), ("new", "test", "memory")],
    )


def test_failure_clusters_align_with_labelled_causes(spark, samples):
    labels = read_failure_causes(samples["sf0.1"])
    rows = learning.failure_clusters(spark, samples["sf0.1"]).collect()
    sizes = Counter(row.group_id for row in rows)
    cause_counts = defaultdict(Counter)
    assert all(
        0 <= row.group_id < 40 and row.group_size == sizes[row.group_id] for row in rows
    )
    for row in rows:
        if row.app_id in labels:
            cause_counts[row.group_id][labels[row.app_id]] += 1
    assert sum(max(group.values()) for group in cause_counts.values()) >= 0.75 * sum(
        map(Counter.total, cause_counts.values())
    )


@pytest.mark.parametrize("texts", [["lost node 1", "lost node 22"], ["1", "22"], [" "]])
def test_texts_differing_only_in_numbers_share_a_cluster(spark, texts):
    reports = make_df(
        spark, "app_reports_raw", [make_failure_report(text, text) for text in texts]
    )
    assert [row.group_size for row in cluster_failures(reports).collect()] == [
        len(texts)
    ] * len(texts)


def test_load_forecast_beats_seasonal_naive_baseline(spark, samples):
    apps = {
        app["app_id"]: app for app in read_records(samples["sf0.1"], "cluster_apps")
    }.values()
    counts = Counter(
        (
            app["cluster_id"],
            app["submitted_at"].replace(minute=0, second=0, microsecond=0),
        )
        for app in apps
    )
    rows = learning.cluster_load_forecast(spark, samples["sf0.1"]).collect()
    assert set(Counter(row.cluster_id for row in rows).values()) == {168}
    assert all(
        row.actual_apps == counts[row.cluster_id, row.hour_start] for row in rows
    )
    naive_error = sum(
        abs(
            row.actual_apps
            - counts[row.cluster_id, row.hour_start - timedelta(weeks=1)]
        )
        for row in rows
    )
    assert sum(abs(row.actual_apps - row.forecast_apps) for row in rows) <= naive_error


def test_load_forecast_includes_only_clusters_seen_before_cutoff(spark):
    apps = [
        {"app_id": "a", "cluster_id": "young", "submitted_at": at(days=-1)},
        {"app_id": "b", "cluster_id": "unborn", "submitted_at": at(days=0)},
        {"app_id": "c", "cluster_id": "young", "submitted_at": at(days=7)},
    ]
    rows = forecast_last_week(make_df(spark, "cluster_apps", apps)).collect()
    assert sorted(row.hour_start for row in rows) == [
        at(hours=hour - 1.5) for hour in range(168)
    ]
    assert all(
        row.cluster_id == "young"
        and row.actual_apps == 0
        and 0 <= row.forecast_apps <= 1
        for row in rows
    )


def test_anomalous_logs_rank_highest_on_matching_score_component(spark, tiny_blocks):
    baseline = ["started 1", "read 20 rows", "done"]
    texts = {run_id: baseline for run_id in range(20)}
    texts |= {
        100: [*baseline, "disk on fire"],
        101: baseline[:1],
        102: baseline + baseline[1:2] * 200,
    }
    logs = [
        (run_id, line_no, f"2025-03-04 01:02:03.456 INFO {message}")
        for run_id, messages in texts.items()
        for line_no, message in enumerate(messages)
    ]
    scored = log_anomaly_scores(
        make_df(spark, "job_logs", logs + logs[:3] * 50),
        make_df(spark, "runs", map(run, texts)),
    )
    rows = {row.run_id: row for row in scored.collect()}
    for score_column, run_id in [
        ("rare_score", 100),
        ("missing_score", 101),
        ("volume_score", 102),
    ]:
        assert (
            max(rows, key=lambda candidate_id: rows[candidate_id][score_column])
            == run_id
        )
        assert rows[run_id].anomaly_score > 3 * rows[0].anomaly_score
    assert rows[100].oddest_line_no == 3
    assert rows[0].anomaly_score == pytest.approx(rows[1].anomaly_score)


def test_anomaly_scores_include_stack_traces_and_all_logged_runs(spark):
    baseline = ["2025-03-04 01:02:03.456 INFO started", "\tplain output"]
    # The stack trace and crash message are synthetic.
    texts = dict.fromkeys(range(20), baseline)
    texts |= {
        100: baseline + ["java.lang.OutOfMemoryError"] * 500,
        101: ["Segmentation fault"],
    }
    logs = [
        (run_id, line_no, line)
        for run_id, lines in texts.items()
        for line_no, line in enumerate(lines)
    ]
    logs.append((999, 1, None))
    scored = log_anomaly_scores(
        make_df(spark, "job_logs", logs), make_df(spark, "runs", map(run, texts))
    )
    scores = dict(scored.select("run_id", "anomaly_score").collect())
    assert set(scores) == {*texts, 999}
    assert min(scores[100], scores[101]) > 10 * scores[0]
