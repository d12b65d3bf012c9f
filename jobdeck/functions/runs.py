"""Column expressions for the scheduler's run records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JOB_KEY_COLUMNS = ["project", "flow_id", "job_id"]
FLOW_KEY_COLUMNS = ["project", "flow_id"]
RUN_ORDER_COLUMNS = ["started_at", "run_id"]

# A run's label is its job name on the cluster: prefix, project, flow, execution and attempt.
LABEL_PREFIX = "azk"
LABEL_FORMAT = "%s_%s_%s_%s.%s"

# The setting that exposes the label to scripts.
LABEL_SETTING = "mapred.job.name"


def cluster_label(prefix: str = LABEL_PREFIX) -> Column:
    """Build the run's job name on the cluster. Missing fields render as ``null``, and sibling jobs share a label."""
    return F.format_string(
        LABEL_FORMAT, F.lit(prefix), "project", "flow_id", "exec_id", "attempt"
    )


def is_sql_run() -> Column:
    return F.col("job_type") == "sql"


def is_spark_run() -> Column:
    return F.col("job_type") == "spark"
