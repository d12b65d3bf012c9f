"""Move expired executions from the history tables to an archive and deduplicate the remaining rows."""

from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobdeck.functions.times import interval
from jobdeck.jobs.environment import create_child_session
from jobdeck.operators.skew import BLOCK, COPIES, expand_copies, colocating_join
from jobdeck.session import run_concurrently
from jobdeck.sources import files
from jobdeck.sources.scratch import materialize, staging_folder
from jobdeck.sources.tables import (
    read_table,
    replace_partitions,
    replace_table,
    table_path,
)

# Tables subject to retention, each mapped to the column that identifies a row within a run.
RETAINED_TABLES = {
    "runs": "run_id",
    "run_props": "prop_key",
    "launcher_events": "seq",
    "job_logs": "line_no",
}
RETENTION_DAYS = 30

# Read partition values as strings so that every row is written back to its original partition directory.
_PARTITIONS_AS_TEXT = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def expired_runs(runs: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Return the run ids of executions whose runs all ended more than ``days`` days before the latest run started."""
    cutoff = runs.select(F.max("started_at") - interval(f"{days} DAYS")).scalar()
    retained_execs = (
        runs.filter(F.col("ended_at").isNull() | (F.col("ended_at") >= cutoff))
        .select("exec_id")
        .distinct()
    )
    return runs.join(materialize(retained_execs), "exec_id", "anti").select("run_id")


def apply_retention(
    spark: SparkSession, store_dir: str, archive_dir: str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Rewrite the tables in ``store_dir`` and return per-table counts of archived, duplicate and retained rows.

    Partitioning is preserved in both the table and its archive. Partitions with no rows removed are not rewritten.
    ``archive_dir`` is specific to one retention pass: reusing it resumes that pass, so each new pass needs a new
    directory. Nothing else may write to the tables until the pass is complete.
    """
    session = create_child_session(spark, _PARTITIONS_AS_TEXT)
    # Snapshot the expired runs first, because the runs table may already have been rewritten on restart.
    progress = files.Progress(spark, f"{archive_dir}/_progress")
    expired_path = f"{archive_dir}/expired_runs"
    if not progress.is_done("expired_runs"):
        replace_table(
            expired_runs(read_table(spark, store_dir, "runs"), days), expired_path
        )
        progress.record("expired_runs")
    expired = (
        session.read.schema("run_id BIGINT")
        .parquet(expired_path)
        .withColumn("_expired", F.lit(True))
    )
    pending_tables = [table for table in RETAINED_TABLES if not progress.is_done(table)]
    run_concurrently(
        session,
        *[
            partial(
                _apply_table_retention, store_dir, archive_dir, table, expired, progress
            )
            for table in pending_tables
        ],
    )
    return reduce(
        DataFrame.union,
        [_summarize_retention(spark, archive_dir, table) for table in RETAINED_TABLES],
    )


def _apply_table_retention(
    store_dir: str,
    archive_dir: str,
    table: str,
    expired: DataFrame,
    progress: files.Progress,
) -> None:
    """Stage the flagged rows and archive the expired ones before overwriting. A restart reuses the staged copy."""
    spark = expired.sparkSession
    path = table_path(store_dir, table)
    key = RETAINED_TABLES[table]
    staging_dir = f"{archive_dir}/_staged/{table}"
    stats_path = f"{archive_dir}/partitions/{table}"
    with staging_folder(spark, staging_dir, table) as attempt_dir:
        if not any(map(progress.is_done, files.list_names(spark, staging_dir))):
            partition_cols = _partition_columns(spark, path)
            # Use mergeSchema because the declared schema would drop any columns added to the stored table.
            source = spark.read.parquet(path, mergeSchema=True)
            if partition_cols:
                counts = (
                    _flag_expired_rows(_fingerprint_rows(source, key), "key", expired)
                    .groupBy("parent")
                    .agg(*_retention_aggregates())
                )
                changed = _get_changed_partitions(
                    replace_table(
                        _count_by_partition(counts, partition_cols), stats_path
                    )
                )
                reader = spark.read.schema(source.schema).option("basePath", path)
                rows = (
                    reader.parquet(*[path + folder for folder in changed])
                    if changed
                    else source.limit(0)
                )
                flagged = replace_table(
                    _flag_expired_rows(rows, key, expired), attempt_dir
                )
            else:
                # There are no partitions to prune, so collect row counts during the staging write. The observation
                # runs in the write's final stage, where Spark counts each task once regardless of retries.
                observation = Observation()
                flagged = replace_table(
                    _flag_expired_rows(source, key, expired).observe(
                        observation, *_retention_aggregates()
                    ),
                    attempt_dir,
                )
                counts = [
                    F.lit(count).cast("bigint").alias(name)
                    for name, count in observation.get.items()
                ]
                table_counts = spark.range(1, numPartitions=1).select(
                    F.lit("/").alias("parent"), *counts
                )
                replace_table(
                    _count_by_partition(table_counts, partition_cols), stats_path
                )
            expired_rows = expand_copies(flagged.filter("_expired").drop("_expired"))
            replace_table(expired_rows, table_path(archive_dir, table), partition_cols)
            progress.record(attempt_dir.rpartition("/")[2])
        staged_name = next(
            filter(progress.is_done, files.list_names(spark, staging_dir))
        )
        retained_rows = (
            spark.read.parquet(f"{staging_dir}/{staged_name}")
            .filter("_expired IS NULL")
            .drop("_expired", COPIES)
        )
        _publish(
            retained_rows, _get_changed_partitions(spark.read.parquet(stats_path)), path
        )
        progress.record(table)


def _partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer the partition columns from the nested ``column=value`` directories under ``path``."""
    subdir = next((name for name in files.list_names(spark, path) if "=" in name), None)
    return (
        [
            unquote(subdir.partition("=")[0]),
            *_partition_columns(spark, f"{path}/{subdir}"),
        ]
        if subdir
        else []
    )


def _flag_expired_rows(rows: DataFrame, key: str, expired: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``COPIES`` count and an ``_expired`` flag, using a single shuffle."""
    joined = colocating_join(rows, expired, "run_id", told_apart_by=key)
    return (
        joined.groupBy(*rows.columns, "_expired", BLOCK)
        .agg(F.sum(COPIES).alias(COPIES))
        .drop(BLOCK)
    )


def _fingerprint_rows(source: DataFrame, key: str) -> DataFrame:
    """Project each row to its file's ``parent`` directory, keys and row hash, enough to detect changed partitions."""
    file_path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    parent_dir = F.left(file_path, F.length(file_path) - F.length(file_name)).alias(
        "parent"
    )
    return source.select(
        parent_dir,
        "run_id",
        F.col(key).alias("key"),
        F.xxhash64(*source.columns).alias("hash"),
    )


def _retention_aggregates() -> list[Column]:
    """Return aggregate expressions for the total, archived and retained counts of flagged rows."""
    is_expired = F.isnotnull("_expired")
    return [
        F.sum(COPIES).alias("rows_before"),
        F.sum(F.when(is_expired, F.col(COPIES)).otherwise(0)).alias("rows_archived"),
        F.count_if(~is_expired).alias("rows_after"),
    ]


def _count_by_partition(counts: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return the counts of non-empty partitions, replacing the ``parent`` URI with a table-relative ``folder``."""
    encoded_path = F.regexp_extract(
        "parent", rf"((?:/[^/]+){{{len(partition_cols)}}})/\z", 1
    )
    partition_dir = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return (
        counts.filter("rows_before > 0")
        .withColumn("folder", partition_dir)
        .drop("parent")
    )


def _get_changed_partitions(partition_stats: DataFrame) -> dict[str, int]:
    """Map the directory of each partition with rows to remove to its retained row count."""
    return dict(
        partition_stats.filter("rows_after < rows_before")
        .select("folder", "rows_after")
        .collect()
    )


def _publish(
    retained_rows: DataFrame, changed_partitions: dict[str, int], path: str
) -> None:
    """Overwrite the changed partitions. This operation is idempotent."""
    partition_cols = [
        unquote(part.partition("=")[0])
        for part in next(iter(changed_partitions), "").split("/")[1:]
    ]
    if partition_cols:
        replace_partitions(retained_rows, path, partition_cols)
        for empty_partition in (
            folder for folder, row_count in changed_partitions.items() if not row_count
        ):
            replace_table(
                retained_rows.drop(*partition_cols).limit(0), path + empty_partition
            )
    elif changed_partitions:
        replace_table(retained_rows, path)


def _summarize_retention(
    spark: SparkSession, archive_dir: str, table: str
) -> DataFrame:
    count_cols = ("rows_before", "rows_archived", "rows_after")
    partition_stats = spark.read.parquet(f"{archive_dir}/partitions/{table}")
    return partition_stats.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    ).select(
        F.lit(table).alias("table_name"),
        "rows_before",
        "rows_archived",
        F.expr("rows_before - rows_archived - rows_after").alias("repeats_removed"),
        "rows_after",
    )
