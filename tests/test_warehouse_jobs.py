"""Tests for rerun and failure behavior of the built-in warehouse jobs."""

import shutil
from datetime import date, datetime

import pytest

from jobdeck.definitions import definition
from jobdeck.jobs import CheckFailed, JobError, run_job
from jobdeck.plans import queries as plans
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        plans.orders_by_status,
        plans.revenue_summaries,
        plans.customer_snapshot,
        plans.event_summary_backfill,
        plans.report_exports,
        plans.quality_gate,
        plans.supplier_flags,
    ],
)
def test_rerun_is_idempotent_with_or_without_existing_catalog(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first", tmp_path / "uncatalogued")
    for dir_name in ("first", "uncatalogued"):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path / dir_name)),
            awkward_dir,
            definition(job.__name__),
        )


def test_empty_overwrite_preserves_existing_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        orders=[(1, 1, "O", 5.0, None, None), (2, None, "", None, None, None)],
    )
    assert_rows(
        plans.orders_by_status(spark, data_dir, str(tmp_path)),
        [("O", 1, 1, 5.0), ("unknown", 1, 0, None)],
    )
    assert {
        path.parent.name for path in list_data_files(tmp_path / "orders_by_status")
    } == {"status=O", "status=unknown"}


def test_rerun_drops_stale_status_partitions(spark, tmp_path):
    for status in "FP":
        data_dir = write_tables(
            tmp_path / status, orders=[(1, 1, status, 5.0, None, None)]
        )
        assert_rows(
            plans.orders_by_status(spark, data_dir, str(tmp_path)),
            [(status, 1, 1, 5.0)],
        )


def test_daily_readings_accepts_only_decimal_numbers_in_single_json_object(
    spark, tmp_path
):
    valid_json = ['{"k": 60}', ' {"k": " +6e1 "} ', '{"k": ".6e2"}']
    # Intentionally malformed payloads.
    invalid_json = ['{"k": 60} junk', '{"k":60}{"k":1}', '[{"k":60}]', '{"k":60}]']
    invalid_json += ['{"k":"60d"}', '{"k":"60f"}', '{"k":"inf"}']
    data_dir = write_tables(
        tmp_path,
        events=[
            (1, None, 1, "view", 60.0, props) for props in valid_json + invalid_json
        ],
    )
    assert_rows(plans.daily_readings(spark, data_dir), [(None, 10, 7, 3, 3.0)])


def test_registers_landed_partitions_in_any_order_without_modifying_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    for day, columns in [
        (2, ["'view' AS event_type"]),
        (1, ["'view' AS event_type", "2.5D AS value"]),
    ]:
        spark.range(2).selectExpr(columns).write.parquet(
            f"{landing_dir}/event_day=2024-01-0{day}"
        )
        landed_files = list_data_files(landing_dir)
        for _ in range(2):
            plans.register_landed_events(
                spark, str(landing_dir), str(tmp_path / "tables"), with_values=day == 1
            )
    expected = [
        (date(2024, 1, 1), "view", 2, 2, 5.0),
        (date(2024, 1, 2), "view", 2, 0, None),
    ]
    assert_rows(plans.landed_event_summary(spark, str(tmp_path / "tables")), expected)
    assert list_data_files(landing_dir) == landed_files


def test_failed_merge_preserves_snapshot_and_retry_is_idempotent(spark, tmp_path):
    orders = [
        (1, 7, "F", 1.0, None, None),
        (2, 7, "P", 2.0, at(days=0), None),
        (3, 7, None, 4.0, at(days=9), None),
    ]
    data_dir = write_tables(tmp_path / "data", orders=orders, customer=[])
    job = plans.load_job(spark, "customer_snapshot", data_dir, str(tmp_path))
    first_batch, second_batch = (
        job.override({"hivevar.last_day": day}) for day in ("2025-03-09", "2025-04-01")
    )
    # An intentionally corrupt file makes the merge fail mid-write.
    (tmp_path / "damaged.parquet").write_text("not a Parquet file")

    run_job(spark, first_batch).check()
    for table in ("orders", "customer"):
        assert not run_job(
            spark,
            second_batch.override(
                {f"input.{table}": str(tmp_path / "damaged.parquet")}
            ),
        ).succeeded
    assert_rows(
        plans.read_customer_snapshot(spark, str(tmp_path)), [(7, None, 2, 3.0, 2, "P")]
    )
    for batch in (second_batch, second_batch, first_batch):
        run_job(spark, batch).check()
        assert_rows(
            plans.read_customer_snapshot(spark, str(tmp_path)),
            [(7, None, 3, 7.0, 3, None)],
        )


@pytest.mark.parametrize("job", [plans.customer_snapshot, plans.event_summary_backfill])
def test_batches_cover_min_and_max_timestamps(spark, tmp_path, job):
    timestamps = list(enumerate([datetime.min, at(), datetime.max]))
    orders = [(key, 7, "O", 1.0, timestamp, None) for key, timestamp in timestamps]
    events = [(key, timestamp, 1, "view", 1.0, None) for key, timestamp in timestamps]
    data_dir = write_tables(tmp_path, orders=orders, events=events, customer=[])
    assert_matches_sql(job(spark, data_dir), data_dir, definition(job.__name__))


@pytest.mark.parametrize(
    ("discount", "passes"), [(1.0, True), (float("nan"), False), (None, False)]
)
def test_quality_gate_fails_job_on_violation(spark, tmp_path, discount, passes):
    tables = {
        "customer": [{"c_custkey": 1}],
        "orders": [{"o_orderkey": 1, "o_custkey": 1}],
        "lineitem": [{"l_orderkey": 1, "l_discount": discount}],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    result = run_job(
        spark, plans.load_job(spark, "quality_gate", data_dir, str(tmp_path))
    )
    assert result.exit_code == (
        0 if passes else CheckFailed.exit_code
    ), result.diagnostics
    assert ("bad_discount" in result.diagnostics) != passes
    assert spark.read.parquet(str(tmp_path / "check_results")).filter(
        "passed"
    ).count() == (5 if passes else 4)


def test_loads_valid_lines_and_quarantines_malformed_lines_with_reason(spark, tmp_path):
    # Synthetic lines; the last five are intentionally malformed.
    lines = [
        "1|2|3.5|2024-02-29",
        r"2|\N|\N|\N",
        "3|2|3.5",
        "4|2|3.5|2024-02-29|",
        "5||1|2024-01-01",
        "6|1|1|2023-02-29",
        "7|1|1|2024",
    ]
    (tmp_path / "text").mkdir()
    (tmp_path / "text/orders.txt").write_text("\n".join(lines).replace("|", "\x01"))
    expected = [
        (1, "loaded", 2, 3.5, date(2024, 2, 29)),
        (2, "loaded", None, None, None),
    ]
    expected += [
        (key, "wrong_field_count" if key < 5 else "bad_value", None, None, None)
        for key in range(3, 8)
    ]
    for _ in range(2):
        assert_rows(
            plans.load_order_text(spark, str(tmp_path / "text"), str(tmp_path)),
            expected,
        )
    assert (tmp_path / "loaded_orders/order_year=2024").is_dir()
    quarantined = spark.read.parquet(str(tmp_path / "quarantined_order_lines")).select(
        "line"
    )
    assert_rows(quarantined, [(line.replace("|", "\x01"),) for line in lines[2:]])


def test_restarted_flow_skips_completed_job(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "data"
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns("nation*"))
    with pytest.raises(JobError, match="nation.parquet does not exist"):
        plans.top_suppliers_flow(spark, str(data_dir), str(tmp_path))
    staged_files = list_data_files(tmp_path / "supplier_volumes")
    assert_matches_sql(
        plans.top_suppliers_flow(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        definition("top_suppliers_flow"),
    )
    assert (
        staged_files and list_data_files(tmp_path / "supplier_volumes") == staged_files
    )
