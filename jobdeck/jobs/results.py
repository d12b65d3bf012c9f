"""Write job results according to the job's client flags."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobdeck.functions.properties import CLIENT_FLAG_PREFIX
from jobdeck.jobs.definition import CheckFailed, Job
from jobdeck.sources.exports import is_delimited, write_export

log = logging.getLogger(__name__)

_MAX_VIOLATIONS_SHOWN = 10

# Lowercase client flags mapped to Spark writer options. _TEXT_FLAGS applies only to delimited formats.
_WRITER_FLAGS = {"compression": "compression", "maxrecordsperfile": "maxRecordsPerFile"}
_TEXT_FLAGS = {
    "showheader": "header",
    "delimiterfordsv": "sep",
    "nullemptystring": "nullValue",
}


@dataclass(frozen=True)
class ClientFlags:
    """A job's output format, writer options and whether its script continues on error."""

    file_format: str
    options: dict[str, str]
    force: bool

    @classmethod
    def of(cls, job: Job) -> "ClientFlags":
        """Parse the ``params.`` properties, warning about any that have no effect on this job.

        An inline value in the key (``--name=value``) takes precedence over the property value. The default is ``true``.
        """
        values, raw_names = {}, {}
        for flag, value in job.namespace(CLIENT_FLAG_PREFIX).items():
            raw_name, _, inline_value = flag.partition("=")
            name = raw_name.lstrip("-").lower()
            values[name], raw_names[name] = inline_value or value or "true", raw_name
        if "nullemptystring" in values:
            values["nullemptystring"] = (
                "" if values["nullemptystring"].lower() == "true" else "NULL"
            )
        file_format = values.get("outputformat", "parquet")
        is_sql = job.get("type") == "sql"
        writer_flags = _WRITER_FLAGS | (
            _TEXT_FLAGS if is_delimited(file_format) else {}
        )

        applicable_flags = {"force"} if is_sql else set()
        if job.get("output") or (is_sql and job.get("results.dir")):
            applicable_flags |= {"outputformat", *writer_flags}
        for name in sorted(values.keys() - applicable_flags):
            log.warning("the client flag %s has no effect", job.scrub(raw_names[name]))
        options = {
            option: values[name]
            for name, option in writer_flags.items()
            if name in values
        }
        return cls(file_format, options, values.get("force", "").lower() == "true")

    def export(self, df: DataFrame, path: str) -> None:
        write_export(df, path, self.file_format, **self.options)


def write_job_result(
    result_df: DataFrame, job: Job, flags: ClientFlags, *extra_paths: str
) -> None:
    """Write a job's final result to its ``output`` and ``extra_paths``, or just evaluate it if neither is set.

    With ``fail.on.rows = true``, each result row is treated as a violation and a non-empty result fails the job.
    """
    is_check = job.get("fail.on.rows") == "true"
    output_path = job.get("output") and job.resolve(job.get("output"))
    paths = [path for path in (output_path, *extra_paths) if path and result_df.columns]
    for path in paths:
        flags.export(result_df, path)
    if not paths and not is_check:
        force_evaluation(result_df)
    if is_check and (violations := result_df.take(_MAX_VIOLATIONS_SHOWN)):
        raise CheckFailed(
            f"the check found violations, among them {[row.asDict() for row in violations]}"
        )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a query on the executors with a no-op write, to surface runtime errors and failed assertions."""
    if df.columns and not df.isLocal():
        df.write.format("noop").mode("overwrite").save()
