"""Helpers for building test tables and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobdeck.operators.skew import MIN_BLOCK_ROWS_SETTING
from jobdeck.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 9, 1, 30)

# Split even small groups so that small inputs exercise the skew-handling code paths.
SMALL_BLOCK_SETTINGS = {MIN_BLOCK_ROWS_SETTING: "3"}

# Settings that must not affect results. This time zone has a DST gap starting 30 minutes after START_TIME.
NON_DEFAULT_SETTINGS = {
    **SMALL_BLOCK_SETTINGS,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def run(run_id: int, **columns) -> dict:
    """Build a row for the runs table, overriding the default values with ``columns``."""
    defaults = {
        "project": "p",
        "flow_id": "f",
        "job_id": "j",
        "exec_id": 1,
        "attempt": 0,
        "job_type": "sql",
    }
    return {
        "run_id": run_id,
        **defaults,
        "cluster_id": "c",
        "started_at": START_TIME,
        **columns,
    }


def event(
    run_id: int, seq: int, kind: str, state: str, app_id: str | None = None, **offset
) -> tuple:
    """Build a launcher_events row with no ingestion delay."""
    return (run_id, seq, at(**offset), kind, state, app_id, at(**offset))


def report(
    app_id: str,
    fetch_no: int,
    status: str | None,
    diagnostics: str | None = None,
    **offset,
) -> tuple:
    """Build an app_reports_raw row with a valid JSON body."""
    return (
        app_id,
        json.dumps({"finalAppStatus": status, "diagnosticsInfo": diagnostics}),
        fetch_no,
        at(**offset),
    )


def make_failure_report(app_id: str, diagnostics: str, **offset) -> tuple:
    return report(app_id, 1, "FAILED", diagnostics, **offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing columns are null). ``schema`` is DDL or a table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = conn.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order and float rounding errors."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df, data_dir: str, sql: str) -> list[tuple]:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, expected)
    return expected


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the relative paths of the table's Parquet files, excluding hidden paths that readers ignore."""
    paths = (path.relative_to(table_dir) for path in table_dir.rglob("*.parquet"))
    return {
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
