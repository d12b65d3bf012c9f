"""Distribute this library to the executors for the few steps that run Python there."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from jobdeck.sources import files
from jobdeck.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors that do not have it installed, once per application."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{scratch_folder(spark, 'library')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
