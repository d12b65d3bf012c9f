"""Input table schemas and helpers for reading and writing plain Parquet tables."""

import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobdeck.session import run_concurrently, scoped_settings
from jobdeck.sources import files

HISTORY_SCHEMAS = {
    "runs": """
        run_id BIGINT, project STRING, flow_id STRING, job_id STRING, exec_id BIGINT, attempt INT,
        job_type STRING, cluster_id STRING, submit_user STRING,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, exit_code INT""",
    "run_props": "run_id BIGINT, prop_key STRING, prop_value STRING",
    "prop_fallbacks": "job_type STRING, prop_key STRING, system_value STRING, default_value STRING",
    "memory_limits": "cluster_id STRING, max_xms STRING, max_xmx STRING",
    "launcher_events": """
        run_id BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, state STRING, app_id STRING,
        received_at TIMESTAMP_NTZ""",
    "app_reports_raw": "app_id STRING, body STRING, fetch_no BIGINT, fetched_at TIMESTAMP_NTZ",
    "job_logs": "run_id BIGINT, line_no BIGINT, line STRING",
    "cluster_apps": """
        app_id STRING, cluster_id STRING, app_name STRING, queue_name STRING,
        submitted_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ,
        vcore_seconds BIGINT, mb_seconds BIGINT, peak_mb INT""",
    "job_files": """
        file_id BIGINT, project STRING, flow_id STRING, job_id STRING, uploaded_at TIMESTAMP_NTZ, body STRING""",
    "sql_scripts": "script_id BIGINT, project STRING, script_path STRING, uploaded_at TIMESTAMP_NTZ, body STRING",
    "flow_edges": "project STRING, flow_id STRING, job_id STRING, depends_on STRING",
    "failure_labels": "app_id STRING, cause STRING",
    "warehouse_columns": """
        table_name STRING, ordinal BIGINT, column_name STRING, data_type STRING, is_partition BOOLEAN""",
}

WAREHOUSE_SCHEMAS = {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE,
        l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING,
        l_shipdate TIMESTAMP_NTZ""",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

SCHEMAS = HISTORY_SCHEMAS | WAREHOUSE_SCHEMAS

# Opening a file costs more than writing a few rows to it, so even a small write should use every core.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream. Each file is processed once, so new rows must arrive in new files."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source treats a plain path as a directory, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``rows`` and return the stored table."""
    _write(rows, path, partition_by, "overwrite", partitionOverwriteMode="static")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def replace_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite several tables under ``output_dir`` concurrently and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *[
            partial(replace_table, rows, f"{output_dir}/{name}")
            for name, rows in tables.items()
        ],
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _write(rows, path, partition_by, "overwrite", partitionOverwriteMode="dynamic")


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    # Appends share a staging directory by default, so each would also commit files left by an earlier failed write.
    unique_attempt_options = {
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
    }
    _write(rows, path, partition_by, "append", **unique_attempt_options)


def _write(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: str
) -> None:
    if not partition_by:
        rows.write.options(**options).parquet(path, mode)
        return
    # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    with scoped_settings(rows.sparkSession, _PARALLEL_WRITE_SETTINGS):
        rows.hint("rebalance", *partition_by).write.options(**options).parquet(
            path, mode, list(partition_by)
        )
