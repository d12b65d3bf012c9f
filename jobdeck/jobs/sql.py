"""Run parameterised SQL queries and scripts: split statements and substitute variables, leaving parsing to Spark."""

import hashlib
import os
import re
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobdeck.functions.properties import SETTING_PREFIX, VARIABLE_PREFIX
from jobdeck.functions.runs import LABEL_SETTING
from jobdeck.functions.sql_text import (
    QUOTED_IDENTIFIER_PATTERN,
    COMMENT_PATTERN,
    LITERAL_PATTERN,
    STATEMENT_PATTERN,
)
from jobdeck.jobs.definition import CheckFailed, Job, JobError
from jobdeck.jobs.environment import apply_setting, create_child_session, read_inputs
from jobdeck.jobs.results import ClientFlags, write_job_result, force_evaluation
from jobdeck.session import scoped_settings
from jobdeck.sources import files
from jobdeck.sources.exports import read_file, write_export

# Warehouse scripts expect invalid casts to return null and overwrites to replace only the partitions written to.
# Spark's variable substitution is disabled because it silently replaces undefined variables with an empty string.
SQL_JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variable.substitute": "false",
}

_STATIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "static"}

# Config key that exposes the warehouse directory to scripts.
WAREHOUSE_SETTING = "warehouse.dir"

_QUOTED_OR_COMMENT_PATTERN = re.compile(
    rf"({LITERAL_PATTERN}|{QUOTED_IDENTIFIER_PATTERN}|/\*\+.*?\*/)|{COMMENT_PATTERN}",
    re.DOTALL,
)
_ANY_PLACEHOLDER_PATTERN = re.compile(r"\$\{(?:(\w+):)?([^}$\s]+)\}")
_SET_PATTERN = re.compile(
    r"SET\s+(?:(hivevar|hiveconf):)?([^\s=`(]+)\s*=(.*)", re.DOTALL | re.IGNORECASE
)
_CREATE_IF_NOT_EXISTS_PATTERN = re.compile(
    r"CREATE\s+(?:\w+\s+){1,2}IF\s+NOT\s+EXISTS\b", re.IGNORECASE
)
_REPLACE_TABLE_PATTERN = re.compile(
    rf"(?is)CREATE\s+OR\s+REPLACE\s+(TABLE\s+((?:[\w.]|{QUOTED_IDENTIFIER_PATTERN})+).*)"
)

# Callback that receives a statement's result, its position and whether it is the last statement.
ResultConsumer = Callable[[DataFrame, int, bool], None]


class StatementError(JobError):
    """Raised when the statements at ``positions`` (1-based) fail. Successful statements are not rolled back."""

    def __init__(self, causes: Mapping[int, Exception]):
        super().__init__(
            "\n".join(
                f"statement {position} failed: {cause}"
                for position, cause in causes.items()
            )
        )
        self.positions = tuple(causes)


class SqlSession:
    """An isolated session in which statements share views, variables and settings.

    ``variables`` are substituted as raw text, so they must come from a trusted source to avoid SQL injection. Pass
    other values in ``args``, which Spark binds to ``:name`` parameter markers as typed literals.
    """

    def __init__(
        self,
        spark: SparkSession,
        variables: Mapping[str, str] | None = None,
        conf: Mapping[str, str] | None = None,
        args: Mapping[str, object] | None = None,
    ):
        self.spark = create_child_session(spark, {**SQL_JOB_SETTINGS, **(conf or {})})
        self.variables = dict(variables or {})
        self._args = dict(args or {})

    def use_warehouse(self, warehouse_dir: str) -> None:
        """Use a database at ``warehouse_dir`` for unqualified tables and tables with a relative ``LOCATION``."""
        location = files.qualify_path(self.spark, warehouse_dir)
        database = f"warehouse_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{location}}",
            location=location,
        )
        self.spark.catalog.setCurrentDatabase(database)
        self.spark.conf.set(WAREHOUSE_SETTING, location)

    def run(
        self, sql_text: str, consumer: ResultConsumer | None = None, force: bool = False
    ) -> DataFrame:
        """Run the statements in order and return the last result.

        Each result is passed to ``consumer``, whose errors are attributed to that statement. Without a consumer, a
        final query stays lazy. The first error stops the script, unless ``force`` defers all errors to the end.
        """
        statements, failures = split_script(sql_text), {}
        if not statements:
            raise JobError("the SQL holds no statement")
        for position, statement in enumerate(statements, start=1):
            try:
                result_df = self._execute(self.substitute(statement))
                if consumer:
                    consumer(result_df, position, position == len(statements))
                elif position < len(statements):
                    force_evaluation(result_df)
            except Exception as error:
                if isinstance(error, CheckFailed) and not failures:
                    raise
                failures[position] = error
                if not force:
                    break
        if failures:
            raise StatementError(failures) from next(iter(failures.values()))
        return result_df

    def substitute(self, text: str, expansion_stack: tuple[str, ...] = ()) -> str:
        """Recursively expand ``${name}``, ``${hivevar:name}``, ``${hiveconf:name}`` and ``${env:name}``."""

        def expand(placeholder: re.Match) -> str:
            namespace = placeholder[1] or "hivevar"
            name = placeholder[2]
            qualified_name = f"{namespace}:{name}"
            if qualified_name in expansion_stack:
                raise JobError(f"{qualified_name} is defined through itself")
            value = self._lookup(namespace, name)
            if value is None:
                raise JobError(f"{qualified_name} is not defined")
            return self.substitute(str(value), (*expansion_stack, qualified_name))

        return _ANY_PLACEHOLDER_PATTERN.sub(expand, text)

    def _lookup(self, namespace: str, name: str) -> str | None:
        if namespace == "hiveconf":
            return self.spark.conf.get(name, None)
        return (
            {"hivevar": self.variables, "env": os.environ}.get(namespace, {}).get(name)
        )

    def _execute(self, statement: str) -> DataFrame:
        set_match = _SET_PATTERN.fullmatch(statement)
        if set_match is None:
            return self._sql(statement)
        namespace, name, value = set_match.groups(default="hiveconf")
        if namespace.lower() == "hivevar":
            self.variables[name] = value.strip()
        else:
            apply_setting(self.spark, name, value.strip())
        return self.spark.range(0).select()

    def _sql(self, statement: str) -> DataFrame:
        try:
            return self.spark.sql(statement, self._args)
        except AnalysisException as error:
            condition = error.getCondition() or ""
            if condition.endswith(
                "_ALREADY_EXISTS"
            ) and _CREATE_IF_NOT_EXISTS_PATTERN.match(statement):
                # Race condition: another job created the object after Spark's existence check, so retry.
                return self.spark.sql(statement, self._args)
            replace_match = _REPLACE_TABLE_PATTERN.fullmatch(statement)
            if condition == "UNSUPPORTED_FEATURE.TABLE_OPERATION" and replace_match:
                return self._replace_table(*replace_match.groups())
            raise

    def _replace_table(self, definition: str, table_name: str) -> DataFrame:
        """Drop and recreate an external table, as Spark cannot replace file-based tables. The drop keeps the files."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table_name)
            and catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise JobError(
                f"{table_name} has no LOCATION of its own and cannot be replaced safely; drop it first"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        with scoped_settings(self.spark, _STATIC_OVERWRITE_SETTINGS):
            return self.spark.sql(f"CREATE {definition}", self._args)


def split_script(sql_text: str) -> list[str]:
    """Split a script on semicolons outside quotes, backticks and comments. Strip comments but keep optimizer hints."""
    stripped_sql = _QUOTED_OR_COMMENT_PATTERN.sub(
        lambda match: match[1] or " ", sql_text
    )
    return [
        statement.strip()
        for statement in re.findall(STATEMENT_PATTERN, stripped_sql)
        if not statement.isspace()
    ]


def sql_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, str],
    variables: Mapping[str, str] | None = None,
    conf: Mapping[str, str] | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run inline SQL in an isolated session. ``tables`` maps temporary view names to paths."""
    session = SqlSession(spark, variables, conf, args)
    for name, path in tables.items():
        read_file(session.spark, path).createOrReplaceTempView(name)
    return session.run(query)


def sql_script(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, str],
    variables: Mapping[str, str] | None = None,
    conf: Mapping[str, str] | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a SQL script file and run it with ``sql_query``."""
    return sql_query(spark, files.read_text(spark, path), tables, variables, conf, args)


def execute_sql_job(spark: SparkSession, job: Job) -> None:
    """Run the job's ``query`` or ``script`` against its inputs.

    The last result is written to ``output``. If ``results.dir`` is set, each query's result is also written to a
    subdirectory named after the statement's position.
    """
    query = job.get("query")
    script = job.get("script")
    if bool(query) == bool(script):
        raise JobError(
            f"a SQL job needs exactly one of query and script, but has {'both' if query else 'neither'}"
        )
    sql_text = query or files.read_text(spark, job.resolve(script))
    session = SqlSession(
        spark, job.namespace(VARIABLE_PREFIX), job.namespace(SETTING_PREFIX)
    )
    session.spark.conf.set(LABEL_SETTING, job.label)
    if warehouse_dir := job.get("warehouse.dir"):
        session.use_warehouse(job.resolve(warehouse_dir))
    for name, input_df in read_inputs(session.spark, job).items():
        input_df.createOrReplaceTempView(name)
    flags = ClientFlags.of(job)
    results_dir = job.get("results.dir") and job.resolve(job.get("results.dir"))
    # Clear stale results so that they aren't mistaken for the output of a query that fails or is skipped in this run.
    for stale_dir in filter(
        str.isdigit, files.list_names(spark, results_dir) if results_dir else []
    ):
        write_export(spark.range(0), f"{results_dir}/{stale_dir}", "json")

    def handle_result(result_df: DataFrame, position: int, is_last: bool) -> None:
        result_paths = (
            [f"{results_dir}/{position}"] if results_dir and result_df.columns else []
        )
        if is_last:
            write_job_result(result_df, job, flags, *result_paths)
        elif result_paths:
            flags.export(result_df, *result_paths)
        else:
            force_evaluation(result_df)

    session.run(sql_text, handle_result, flags.force)
