"""Job definition: job properties, system properties and run identity."""

import posixpath
import re
from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jobdeck.functions.properties import (
    PASSWORD_KEYS,
    parse_entry_key,
    split_entries,
    parse_entry_value,
    is_unparseable,
)
from jobdeck.functions.runs import LABEL_FORMAT, LABEL_PREFIX
from jobdeck.sources import files

# Run identity property keys, mapped to the default used in the label when the value is missing.
IDENTITY_DEFAULTS = {
    "run.project": "null",
    "run.flow": "null",
    "run.execution": "null",
    "run.attempt": "0",
}

_ABSOLUTE_PATH_PATTERN = re.compile(r"/|[A-Za-z][A-Za-z0-9+.-]*:/")
_URL_PASSWORD_PATTERN = re.compile(r"(?i)(password=)[^;&\s]+")


class JobError(Exception):
    """Raised when a job is invalid or fails."""

    exit_code = 1


class CheckFailed(JobError):
    """Raised when a data quality check completes and finds violations."""

    exit_code = 3


@dataclass(frozen=True)
class RunIdentity:
    """Run identifiers supplied at launch. Unset fields fall back to the job properties in ``IDENTITY_DEFAULTS``."""

    project: str | None = None
    flow_id: str | None = None
    exec_id: int | None = None
    attempt: int | None = None


@dataclass(frozen=True)
class Job:
    """Configuration for a single job run. Properties may contain passwords, so they are excluded from ``repr``."""

    properties: Mapping[str, str] = field(repr=False)
    identity: RunIdentity = RunIdentity()
    system: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        identity: RunIdentity = RunIdentity(),
        system: Mapping[str, str] | None = None,
    ) -> "Job":
        """Load a job file. ``working.dir``, the base for relative paths, defaults to the file's directory."""
        job_dir = posixpath.dirname(files.qualify_path(spark, path))
        return cls(
            {"working.dir": job_dir, **read_properties(spark, path)},
            identity,
            system or {},
        )

    @property
    def label(self) -> str:
        """The run identity as a single token, used by history reports to match cluster activity to this run."""
        defaults = [
            self.get(key) or default for key, default in IDENTITY_DEFAULTS.items()
        ]
        parts = [
            default if value is None else value
            for value, default in zip(astuple(self.identity), defaults)
        ]
        return LABEL_FORMAT % (LABEL_PREFIX, *parts)

    @property
    def cluster_name(self) -> str:
        """The job's display name on the cluster: the application name for Spark jobs, the label for SQL jobs."""
        app_name = self.get("type") == "spark" and (
            self.get("spark.app.name") or self.get("spark.main.class")
        )
        return app_name or self.label

    def override(self, properties: Mapping[str, str]) -> "Job":
        return replace(self, properties={**self.properties, **properties})

    def attempt(self, number: int) -> "Job":
        return replace(self, identity=replace(self.identity, attempt=number))

    def get(self, key: str) -> str | None:
        """Return a property value, or ``None`` if it is missing or empty."""
        return self.properties.get(key) or None

    def namespace(self, prefix: str) -> dict[str, str]:
        """Return the properties whose keys start with ``prefix``, with the prefix stripped."""
        return {
            key.removeprefix(prefix): value
            for key, value in self.properties.items()
            if key.startswith(prefix)
        }

    def resolve(self, path: str) -> str:
        """Resolve a relative path against the working directory."""
        base_dir = self.get("working.dir")
        return (
            path
            if base_dir is None or _ABSOLUTE_PATH_PATTERN.match(path)
            else posixpath.join(base_dir, path)
        )

    def resolve_data(self, path: str) -> str:
        """Resolve an input or side file path like ``resolve``, but relative to ``data.dir`` if it is set."""
        return (
            path
            if _ABSOLUTE_PATH_PATTERN.match(path)
            else self.resolve(posixpath.join(self.get("data.dir") or "", path))
        )

    def scrub(self, text: str) -> str:
        """Mask job and system passwords in ``text`` so that it is safe to log."""
        pairs = [*self.properties.items(), *self.system.items()]
        secrets = {
            value
            for key, value in pairs
            if value and key.lower().endswith(PASSWORD_KEYS)
        }
        for secret in sorted(secrets, key=len, reverse=True):
            text = text.replace(secret, "***")
        return _URL_PASSWORD_PATTERN.sub(r"\1***", text)


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Parse a single properties file using the same rules as the bulk load of job files."""
    if not files.exists(spark, path):
        raise JobError(f"properties file {path} does not exist")
    # Spark evaluates a local relation on the driver, so executors don't need the file and its text stays out of plans.
    body_df = spark.createDataFrame(pa.table({"body": [files.read_text(spark, path)]}))
    entries = F.transform(
        split_entries("body"),
        lambda entry: F.array(parse_entry_key(entry), parse_entry_value(entry)),
    )
    is_malformed, pairs = body_df.select(is_unparseable("body"), entries).first()
    if is_malformed:
        raise JobError(f"{path} holds a \\u escape without four hex digits")
    return dict(pairs)
