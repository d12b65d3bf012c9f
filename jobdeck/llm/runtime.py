"""Execution helpers for running Arrow functions in tasks and writing intermediate tables that survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobdeck.session import scoped_settings
from jobdeck.sources.scratch import scratch_folder, staging_folder
from jobdeck.sources.shipping import ship_library

Batches = Iterable[pa.RecordBatch]
Store = Callable[..., DataFrame]

# Upstream shuffle files are never read once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields lists of columns in ``schema`` order."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, schema)


def make_arrow_udf(
    rows: DataFrame, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF for use on ``rows``. Columns not passed to the UDF stay in the JVM."""
    ship_library(rows.sparkSession)
    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    return F.arrow_udf(func, return_type).asNondeterministic()


@contextmanager
def work_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield ``store(rows)``, which writes a temporary table to shared storage. Tables last until the context exits."""
    with staging_folder(spark, scratch_folder(spark, purpose), "tables") as folder:
        yield partial(_store, folder)


def write_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table in shared storage that lasts until the application exits."""
    return _store(scratch_folder(rows.sparkSession, purpose), rows)


def bounded_sample(rows: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``, so the result does not depend on partitioning."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(rows.count(), 1)))
    return (
        rows.where(hash_bucket < 2 * max_rows).orderBy(hash_bucket, key).limit(max_rows)
    )


def _store(folder: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with scoped_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
