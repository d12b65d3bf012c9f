"""Resolve the SQL source of each run: an inline query or a script version."""

from pyspark.sql import DataFrame

from jobdeck.config.settings import with_properties
from jobdeck.functions.runs import is_sql_run
from jobdeck.functions.values import null_if_empty
from jobdeck.operators.ordered import as_of_join
from jobdeck.sources.scratch import materialize


def resolve_sql_sources(
    runs: DataFrame, props: DataFrame, scripts: DataFrame
) -> DataFrame:
    """Return each SQL run's inline ``query``, falling back to the ``script_id`` as of its start time.

    Runs with neither are omitted.
    """
    sql_runs = materialize(
        with_properties(
            runs.filter(is_sql_run()),
            props,
            {"query": "query", "script_path": "script"},
        ).select(
            "run_id",
            "project",
            "started_at",
            "script_path",
            null_if_empty("query").alias("query"),
        )
    )
    script_runs = as_of_join(
        sql_runs.filter("query IS NULL AND script_path IS NOT NULL").drop("query"),
        scripts,
        ["project", "script_path"],
        at="started_at",
        since="uploaded_at",
        version_id="script_id",
    )
    sources = sql_runs.filter("query IS NOT NULL").unionByName(
        script_runs, allowMissingColumns=True
    )
    return materialize(sources.select("run_id", "query", "script_id"))
