"""Test that the physical plans of the main reports avoid unnecessary reads and shuffles."""

import re

import pytest

from jobdeck.catalog import reports
from jobdeck.session import scoped_settings
from tests.helpers import get_physical_plan

REPORTS = reports()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("invalid_sql_runs", "EqualTo(job_type,sql)"),
        ("invalid_sql_runs", "In(prop_key, [query,script])"),
        ("memory_limit_audit", "BroadcastHashJoin [cluster_id"),
        ("effective_props", "BroadcastHashJoin [job_type"),
        (
            "run_app_id",
            "ReadSchema: struct<run_id:bigint,seq:bigint,kind:string,app_id:string>",
        ),
        (
            "run_terminal_state",
            "ReadSchema: struct<run_id:bigint,seq:bigint,kind:string,state:string>",
        ),
        ("log_app_id_recovery", "StringContains(line,INFO Client"),
        ("first_error_context", "row_number(), 3, Partial"),
    ],
)
def test_plans_use_pushdown_column_pruning_and_broadcast_joins(
    spark, samples, name, expected
):
    assert expected in get_physical_plan(REPORTS[name](spark, samples["sf0.001"]))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("run_label", 0),
        ("sql_statement_split", 0),
        ("run_app_id", 1),
        ("app_report_scan", 1),
        ("props_by_namespace", 1),
        ("duration_percentiles", 1),
        ("invalid_sql_runs", 2),
        ("run_report_lookup", 2),
    ],
)
def test_shuffle_count_with_auto_broadcast_disabled(spark, samples, name, shuffles):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(REPORTS[name](spark, samples["sf0.001"]))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["app_report_scan", "run_report_lookup", "run_diagnostics", "decided_runs"]
)
def test_report_body_is_parsed_once(spark, samples, name):
    assert (
        get_physical_plan(REPORTS[name](spark, samples["sf0.001"])).count("from_json(")
        == 1
    )
