"""Render the SQL that each run submitted, with variables and settings substituted."""

import re
import string
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.config.admission import admitted_runs
from jobdeck.config.settings import with_properties
from jobdeck.config.sources import resolve_sql_sources
from jobdeck.config.variables import LABEL_KEY, get_variable_definitions
from jobdeck.functions.log_lines import MASK
from jobdeck.functions.properties import PASSWORD_KEYS
from jobdeck.functions.runs import cluster_label
from jobdeck.functions.sql_text import PLACEHOLDER_PATTERN, split_statements
from jobdeck.operators.skew import spread_join
from jobdeck.sources.scratch import materialize
from jobdeck.sources.shipping import ship_library

# Placeholder resolution statuses, in order of increasing severity.
_STATUSES = ("ok", "undefined", "cycle")
_OK, _UNDEFINED, _CYCLE = range(3)

_PLACEHOLDER_PATTERN = re.compile(PLACEHOLDER_PATTERN)
_SET_PATTERN = re.compile(
    r"(?i:SET)\s+(?:(hivevar|hiveconf):)?([^=]*)=(.*)", re.ASCII | re.DOTALL
)


def rendered_sql(
    runs: DataFrame, props: DataFrame, scripts: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the ``script_id`` and rendered ``sql_text`` of each admitted run, with that run's passwords masked.

    Placeholders that depend on a missing property or a circular reference are left unchanged and set ``status`` to
    ``undefined`` or ``cycle``. Runs without statements get ``no_text``. Each script version is split once. A run's
    statements are rendered sequentially because a ``SET`` can affect any later placeholder.
    """
    ship_library(runs.sparkSession)
    admitted = materialize(admitted_runs(runs, props, limits))
    script_statements = materialize(
        scripts.select("script_id", split_statements("body").alias("statements"))
    )
    sources = spread_join(
        resolve_sql_sources(admitted, props, scripts),
        script_statements,
        ["script_id"],
        "left",
        spread_by="run_id",
    )
    values = (
        get_variable_definitions(props)
        .groupBy("run_id")
        .agg(F.collect_set(F.array("prop_key", "prop_value")).alias("values"))
    )
    statements = F.coalesce(split_statements("query"), "statements")
    rendered = F.arrow_udf(_render_batch, "status STRING, text STRING")(
        statements, "values", cluster_label()
    )

    def mask_password(text: Column, password_col: str) -> Column:
        return F.replace(text, F.coalesce(password_col, F.lit("")), F.lit(MASK))

    return (
        with_properties(admitted, props, {key: key for key in PASSWORD_KEYS})
        .join(sources, "run_id", "left")
        .join(values, "run_id", "left")
        .withColumn("rendered", rendered)
        .withColumn(
            "sql_text", reduce(mask_password, PASSWORD_KEYS, F.col("rendered.text"))
        )
        .select("run_id", "script_id", "rendered.status", "sql_text")
    )


def _render_batch(statements: pa.Array, values: pa.Array, labels: pa.Array) -> pa.Array:
    rows = zip(statements.to_pylist(), values.to_pylist(), labels.to_pylist())
    rendered = [
        _render_statements(stmts or [], {**dict(pairs or []), LABEL_KEY: label})
        for stmts, pairs, label in rows
    ]
    return pa.array(rendered, pa.struct({"status": pa.string(), "text": pa.string()}))


def _render_statements(
    statements: list[str], values: dict[str, str]
) -> tuple[str, str | None]:
    resolved, worst_status, rendered = {}, _OK, []
    for statement in statements:
        _resolve_properties(_keys(statement), values, resolved)
        status, text = _substitute_placeholders(statement, resolved)
        worst_status = max(worst_status, status)
        rendered.append(text)
        if assignment := _SET_PATTERN.fullmatch(text):
            namespace, name, value = (
                part.strip(string.whitespace) for part in assignment.groups("hiveconf")
            )
            values[f"{namespace}.{name}"], resolved = value, {}
    return (
        (_STATUSES[worst_status], ";\n".join(rendered))
        if rendered
        else ("no_text", None)
    )


def _resolve_properties(
    keys: list[str], values: dict[str, str], resolved: dict[str, tuple[int, str]]
) -> None:
    """Add the status and expanded text of ``keys`` to ``resolved`` using an iterative depth-first search.

    A property is marked as a cycle while it is being resolved, so any reference back to it gets that status.
    """
    stack = [(key, False) for key in keys]
    while stack:
        key, dependencies_visited = stack.pop()
        if dependencies_visited:
            resolved[key] = _substitute_placeholders(values[key], resolved)
        elif key in values and key not in resolved:
            resolved[key] = (_CYCLE, "")
            stack += [
                (key, True),
                *((dependency, False) for dependency in _keys(values[key])),
            ]


def _substitute_placeholders(
    text: str, resolved: dict[str, tuple[int, str]]
) -> tuple[int, str]:
    """Return the most severe placeholder status and the text with successfully resolved placeholders substituted."""
    statuses = [_OK]

    def replace_placeholder(placeholder: re.Match) -> str:
        status, value = resolved.get(
            _get_placeholder_key(placeholder), (_UNDEFINED, "")
        )
        statuses.append(status)
        return value if status == _OK else placeholder[0]

    substituted = _PLACEHOLDER_PATTERN.sub(replace_placeholder, text)
    return max(statuses), substituted


def _keys(text: str) -> list[str]:
    return [
        _get_placeholder_key(placeholder)
        for placeholder in _PLACEHOLDER_PATTERN.finditer(text)
    ]


def _get_placeholder_key(placeholder: re.Match) -> str:
    return f"{placeholder[1] or 'hivevar'}.{placeholder[2]}"
