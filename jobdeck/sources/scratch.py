"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobdeck.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="jobdeck-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a new directory ``<parent>/<name>.<random>``, deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)
