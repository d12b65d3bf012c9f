"""Test that each report matches its reference SQL definition."""

import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from jobdeck.catalog import writes_tables, reports
from jobdeck.definitions import definition, is_defined
from jobdeck.jobs.environment import create_child_session
from jobdeck.sources.scratch import scratch_folder
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    NON_DEFAULT_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    write_tables,
)

REPORTS = reports()
SETTINGS = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    "awkward": NON_DEFAULT_SETTINGS,
    "empty": {},
}
CASES = [
    (name, tables)
    for name in REPORTS
    for tables in SETTINGS
    if is_defined(name) or tables == "empty"
]
CASES += [
    (name, "grown")
    for name, report in REPORTS.items()
    if is_defined(name) and writes_tables(report)
]


def check(session, data_dir, name, tables):
    result_df = REPORTS[name](session, data_dir)
    if is_defined(name):
        assert (
            assert_matches_sql(result_df, data_dir, definition(name))
            or tables == "empty"
        )
    else:
        assert result_df.collect() == []


def check_rerun(session, data_dir, name, folder):
    """Run a job on half the rows, add the rest as late-arriving files, and verify a rerun into the same directory."""
    output_dir = scratch_folder(session, name)
    tables = generate_edge_case_tables(seed=7)
    for batch_id in (0, 1):
        batch_tables = {table: rows[batch_id::2] for table, rows in tables.items()}
        if name == "failure_alert_stream":
            # This stream reads runs as a static table, so all runs must be present in the first batch.
            batch_tables["runs"] = [] if batch_id else tables["runs"]
        for table in Path(
            write_tables(folder / str(batch_id), **batch_tables)
        ).iterdir():
            (folder / table.name).mkdir(exist_ok=True)
            shutil.copy(table, folder / table.name / f"{batch_id}.parquet")
        result_df = REPORTS[name](session, str(folder), output_dir)
    assert_matches_sql(result_df, data_dir, definition(name))


def require_scalable_plan(action):
    """Wrap a DataFrame action to reject Cartesian products, nested loop joins and row-at-a-time Python UDFs."""

    def wrapper(df, *args, **kwargs):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
        )
        return action(df, *args, **kwargs)

    return wrapper


@pytest.fixture(scope="module")
def checks(request, spark, samples, awkward_dir, empty_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small report leaves most cores idle."""
    data_dirs = {
        "sample": samples["sf0.01"],
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    sessions = {
        tables: create_child_session(spark, settings)
        for tables, settings in SETTINGS.items()
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def build_check(name, tables):
        if tables == "grown":
            return partial(
                check_rerun,
                sessions["empty"],
                awkward_dir,
                name,
                tmp_path_factory.mktemp(name),
            )
        return partial(check, sessions[tables], data_dirs[tables], name, tables)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            DataFrame, "checkpoint", require_scalable_plan(DataFrame.checkpoint)
        )
        patch.setattr(DataFrame, "collect", require_scalable_plan(DataFrame.collect))
        patch.setattr(
            DataFrame, "write", property(require_scalable_plan(DataFrame.write.fget))
        )
        yield {case: pool.submit(build_check(*case)) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_report(checks, case):
    checks[case].result()
