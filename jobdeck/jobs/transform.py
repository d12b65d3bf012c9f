"""Run user-defined transforms: Python functions that return a DataFrame."""

import importlib
import logging
import posixpath
import sys
import types
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from jobdeck.functions.properties import SPARK_FLAG_PREFIX
from jobdeck.functions.runs import LABEL_SETTING
from jobdeck.jobs.definition import Job, JobError, read_properties
from jobdeck.jobs.environment import create_child_session, read_inputs
from jobdeck.jobs.results import ClientFlags, write_job_result
from jobdeck.sources import files
from jobdeck.sources.exports import read_file

log = logging.getLogger(__name__)

Transform = Callable[..., DataFrame]


def table_transform(
    df: DataFrame,
    transform: Transform,
    args: Sequence[str] = (),
    side_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Call ``transform(df, *args, **lookups)``, passing each side file as a named lookup table.

    No broadcast hint is applied: Spark broadcasts small lookup tables based on file size and shuffles the rest.
    """
    return df.transform(
        transform, *args, **_read_lookup_tables(df.sparkSession, side_files or {})
    )


def execute_transform_job(spark: SparkSession, job: Job) -> None:
    """Run the job's transform and write the result.

    With exactly one input, the transform receives that DataFrame as its first argument. Otherwise it receives the
    session first and the inputs as keyword arguments. Positional arguments come from ``spark.app.arguments``, split
    on whitespace. Each entry in the comma-separated ``spark.files`` becomes a lookup table, named after the file or
    its ``#alias`` suffix.
    """
    transform = _load_transform(spark, job)
    session = create_child_session(spark, _load_spark_settings(spark, job))
    session.conf.set(LABEL_SETTING, job.label)
    inputs = read_inputs(session, job)
    args = job.properties.get("spark.app.arguments", "").split()
    if len(inputs) == 1:
        result_df = table_transform(
            *inputs.values(), transform, args, _get_side_files(job)
        )
    else:
        result_df = transform(
            session,
            *args,
            **inputs,
            **_read_lookup_tables(session, _get_side_files(job)),
        )
    write_job_result(result_df, job, ClientFlags.of(job))


def _read_lookup_tables(
    spark: SparkSession, side_files: Mapping[str, str]
) -> dict[str, DataFrame]:
    for path in side_files.values():
        if not files.exists(spark, path):
            raise JobError(f"side file {path} does not exist")
    return {name: read_file(spark, path) for name, path in side_files.items()}


def _load_transform(spark: SparkSession, job: Job) -> Transform:
    """The function ``spark.main.class``: a name in the Python file ``spark.jar``, else ``package.module.name``."""
    entry_point = job.get("spark.main.class")
    if entry_point is None:
        raise JobError("a transform job needs spark.main.class")
    module_name, _, function_name = entry_point.rpartition(".")
    if app_path := job.get("spark.jar"):
        module = _load_module_from_file(spark, job.resolve(app_path))
    else:
        try:
            module = importlib.import_module(module_name)
        except (ImportError, ValueError) as error:
            raise JobError(
                f"transform {entry_point} cannot be imported: {error}"
            ) from error
    transform = getattr(module, function_name, None)
    if not callable(transform):
        raise JobError(f"transform {entry_point} does not exist")
    return transform


def _load_module_from_file(spark: SparkSession, path: str) -> types.ModuleType:
    if not files.exists(spark, path):
        raise JobError(f"application file {path} does not exist")
    module = types.ModuleType(f"job_application_{uuid.uuid4().hex}")
    sys.modules[module.__name__] = module
    # Pickle the module's functions by value so that executors don't need a copy of the file.
    cloudpickle.register_pickle_by_value(module)
    exec(compile(files.read_text(spark, path), path, "exec"), vars(module))
    return module


def _get_side_files(job: Job) -> dict[str, str]:
    side_files = {}
    for entry in job.properties.get("spark.files", "").split(","):
        path, _, alias = entry.strip().partition("#")
        if path:
            side_files[
                alias or posixpath.basename(path.rstrip("/")).partition(".")[0]
            ] = job.resolve_data(path)
    return side_files


def _load_spark_settings(spark: SparkSession, job: Job) -> dict[str, str]:
    """Settings from ``spark.properties.file``, then from the flag ``sparkconf.conf``."""
    path = job.get("spark.properties.file")
    settings = read_properties(spark, job.resolve(path)) if path else {}
    for flag, value in job.namespace(SPARK_FLAG_PREFIX).items():
        if flag == "conf":
            conf_key, _, conf_value = value.partition("=")
            settings[conf_key] = conf_value
        else:
            log.warning(
                "--%s has no effect once the application runs; pass it to spark-submit",
                flag,
            )
    return settings
