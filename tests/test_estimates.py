"""Test that sketch-based reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from jobdeck.history import queries as history
from tests.helpers import at, read_records, run, write_tables


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data_dir(request, samples, awkward_dir, tmp_path, unusual_session):
    if request.param != "crowded":
        return {"sample": samples["sf0.1"], "awkward": awkward_dir}[request.param]
    high_cardinality_runs = [
        run(n, job_id=str(n), submit_user=str(n // 2), ended_at=at(microseconds=n * n))
        for n in range(120_000)
    ]
    return write_tables(tmp_path, runs=high_cardinality_runs)


def test_duration_percentiles_are_within_rank_error_bound(spark, data_dir):
    durations_by_group = defaultdict(list)
    for record in read_records(data_dir, "runs"):
        started_at = record["started_at"]
        ended_at = record["ended_at"]
        if ended_at and ended_at >= started_at:
            week_start = started_at.date() - timedelta(days=started_at.weekday())
            durations_by_group[
                record["cluster_id"], record["job_type"], week_start
            ].append((ended_at - started_at).total_seconds())
    rows = history.duration_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(durations_by_group)
    for row in rows:
        durations = sorted(durations_by_group[row[:3]])
        assert row.run_count == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * len(durations)) <= 0.001 * len(durations) + 1
                for rank in ranks
            )


def test_rolling_active_counts_are_within_five_percent(spark, data_dir):
    runs_by_cluster_day = defaultdict(list)
    for record in read_records(data_dir, "runs"):
        runs_by_cluster_day[record["cluster_id"], record["started_at"].date()].append(
            record
        )
    rows = history.active_counts_rolling(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(runs_by_cluster_day)
    for row in rows:
        window_runs = [
            record
            for days_ago in range(7)
            for record in runs_by_cluster_day[
                row.cluster_id, row.run_day - timedelta(days=days_ago)
            ]
        ]
        jobs = {
            (record["project"], record["flow_id"], record["job_id"])
            for record in window_runs
        }
        assert row.run_count == len(window_runs)
        assert row.active_jobs == pytest.approx(len(jobs), rel=0.05)
        assert row.active_users == pytest.approx(
            len({record["submit_user"] for record in window_runs} - {None}), rel=0.05
        )
