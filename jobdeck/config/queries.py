"""Entry points for the configuration reports, which read their input tables from ``data_dir``.

Output tables are written under ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.config import (
    admission,
    changes,
    inventory,
    job_files,
    launch,
    rendering,
    settings,
    variables,
)
from jobdeck.history.queries import decided_runs
from jobdeck.sources.scratch import scratch_folder
from jobdeck.sources.tables import read_table, read_tables, replace_table


def invalid_sql_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SQL runs that specify both a script and an inline query, or neither."""
    return admission.invalid_sql_runs(
        *read_tables(spark, data_dir, "runs", "run_props")
    )


def memory_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the heap sizes of SQL runs against their clusters' limits."""
    return admission.memory_limit_audit(
        *read_tables(spark, data_dir, "runs", "run_props", "memory_limits")
    )


def sql_run_admission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the admission decision for each SQL run, including rejection reasons."""
    tables = read_tables(
        spark, data_dir, "runs", "run_props", "memory_limits", "prop_fallbacks"
    )
    output_dir = output_dir or scratch_folder(spark, "admission")
    return admission.publish_admissions(
        admission.evaluate_admissions(*tables), output_dir
    )


def spark_launch_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the launch specification of each Spark run."""
    specs = launch.build_launch_specs(
        *read_tables(spark, data_dir, "runs", "run_props")
    )
    return launch.publish_launch_specs(
        specs, output_dir or scratch_folder(spark, "launches")
    )


def effective_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's effective properties after applying system values and defaults."""
    return settings.effective_props(
        *read_tables(spark, data_dir, "runs", "run_props", "prop_fallbacks")
    )


def props_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's settings, variables and flags by namespace."""
    return settings.props_by_namespace(read_table(spark, data_dir, "run_props"))


def job_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the keys and values of all job files, quarantining unparseable files."""
    output_dir = output_dir or scratch_folder(spark, "job-files")
    return job_files.publish_job_files(
        read_table(spark, data_dir, "job_files"), output_dir
    )


def unknown_prop_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown property keys with suggested corrections."""
    return inventory.unknown_prop_keys(
        *read_tables(spark, data_dir, "runs", "run_props")
    )


def artifact_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jars and files that each project depends on."""
    return inventory.artifact_usage(*read_tables(spark, data_dir, "runs", "run_props"))


def connection_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database servers and accounts in use."""
    return inventory.connection_inventory(
        *read_tables(spark, data_dir, "runs", "run_props", "prop_fallbacks")
    )


def exposed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database accounts whose passwords have appeared in job logs."""
    return inventory.exposed_accounts(
        *read_tables(spark, data_dir, "runs", "run_props", "prop_fallbacks", "job_logs")
    )


def script_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify scripts as in use, unused, or referenced but never uploaded."""
    return inventory.script_usage(
        *read_tables(spark, data_dir, "runs", "run_props", "sql_scripts")
    )


def job_config_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the history of each job's property values with their validity periods."""
    output_dir = output_dir or scratch_folder(spark, "config-history")
    history = changes.job_config_history(
        *read_tables(spark, data_dir, "runs", "run_props")
    )
    return replace_table(history, f"{output_dir}/job_config_history")


def run_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences between each run's properties and its job file."""
    return changes.run_overrides(
        *read_tables(spark, data_dir, "runs", "run_props", "job_files")
    )


def config_change_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the property changes made just before a job started failing."""
    return changes.config_change_before_failure(
        decided_runs(spark, data_dir), read_table(spark, data_dir, "run_props")
    )


def undefined_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undefined variables and settings referenced by SQL runs."""
    return variables.undefined_variables(
        *read_tables(spark, data_dir, "runs", "run_props", "sql_scripts")
    )


def variable_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's variables to their final values."""
    return variables.variable_resolution(read_table(spark, data_dir, "run_props"))


def rendered_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the SQL that each run submitted, with variables substituted and passwords masked."""
    return rendering.rendered_sql(
        *read_tables(
            spark, data_dir, "runs", "run_props", "sql_scripts", "memory_limits"
        )
    )
