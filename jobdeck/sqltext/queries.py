"""Entry points that run the SQL text analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobdeck.sources import files
from jobdeck.sources.tables import read_table, read_tables, table_path
from jobdeck.sqltext import columns, dependencies, lineage, statements


def sql_statement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every stored script into statements and flag those that Spark rejects."""
    return statements.script_statements(read_table(spark, data_dir, "sql_scripts"))


def query_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, failure count and run time for each inline query fingerprint."""
    return statements.query_fingerprints(
        *read_tables(spark, data_dir, "runs", "run_props")
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target table pairs of each current script."""
    return lineage.table_lineage(read_table(spark, data_dir, "sql_scripts"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tables downstream of each warehouse table."""
    return lineage.lineage_closure(read_table(spark, data_dir, "sql_scripts"))


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns of each column that the current scripts write, using the catalog if available."""
    has_catalog = files.exists(spark, table_path(data_dir, "warehouse_columns"))
    catalog = read_table(spark, data_dir, "warehouse_columns") if has_catalog else None
    return columns.column_lineage(read_table(spark, data_dir, "sql_scripts"), catalog)


def misfitting_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts whose column count or order no longer matches the target table's schema."""
    return columns.find_mismatched_inserts(
        *read_tables(spark, data_dir, "sql_scripts", "warehouse_columns")
    )


def stale_input_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SQL runs that started when the latest load of an input table had failed or was still running."""
    return dependencies.stale_input_runs(
        *read_tables(spark, data_dir, "runs", "run_props", "sql_scripts")
    )


def undeclared_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SQL jobs that read a table without declaring a dependency on the job that writes it."""
    return dependencies.undeclared_dependencies(
        *read_tables(spark, data_dir, "job_files", "sql_scripts", "flow_edges")
    )
