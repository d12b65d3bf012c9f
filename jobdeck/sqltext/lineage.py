"""Table-level lineage of the warehouse, based on the current version of every script."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.functions.sql_text import (
    STATEMENT_PATTERN,
    strip_comments,
    replace_literals,
)
from jobdeck.functions.values import ColumnOrName, extract_all_matches, ascii_lower
from jobdeck.operators.graphs import shortest_paths

_TABLE_PATTERN = r"\s+(\w+\.\w+)"
_WRITE_PATTERN = r"insert\s+into(?:\s+table)?|insert\s+overwrite\s+table|create\s+table(?:\s+if\s+not\s+exists)?"
_TARGET_PATTERN = rf"(?<!\w)(?:{_WRITE_PATTERN}){_TABLE_PATTERN}"
_SOURCE_PATTERN = rf"(?<!\w)(?:from|join){_TABLE_PATTERN}"


def current_scripts(scripts: DataFrame) -> DataFrame:
    """Return the latest upload of each script."""
    latest = F.max(F.struct("uploaded_at", "script_id", "body")).alias("latest")
    return (
        scripts.groupBy("project", "script_path")
        .agg(latest)
        .select("project", "script_path", "latest.*")
    )


def current_statements(scripts: DataFrame, literal_as: str = " ") -> DataFrame:
    """Split the latest upload of each script into rows of ``script_id``, ``piece`` (index) and ``statement``.

    Comments are stripped and literals are replaced with ``literal_as``.
    """
    statements = extract_all_matches(
        replace_literals(strip_comments("body"), literal_as), STATEMENT_PATTERN
    )
    return current_scripts(scripts).select(
        "script_id", F.posexplode(statements).alias("piece", "statement")
    )


def table_lineage(scripts: DataFrame) -> DataFrame:
    """Return the distinct pairs of a statement's source and target tables. Only ``schema.table`` names are matched."""
    return (
        current_statements(scripts)
        .withColumn("statement", _normalize_identifiers("statement"))
        .withColumn("targets", _extract_tables("statement", _TARGET_PATTERN))
        .withColumn(
            "source_table", F.explode(_extract_tables("statement", _SOURCE_PATTERN))
        )
        .select("script_id", "source_table", F.explode("targets").alias("target_table"))
        .distinct()
    )


def table_access(sql: ColumnOrName) -> Column:
    """Return a struct of the tables that any statement in ``sql`` ``reads`` and ``writes``, or null for null input."""

    def extract_access(text: Column) -> Column:
        return F.struct(
            _extract_tables(text, _SOURCE_PATTERN).alias("reads"),
            _extract_tables(text, _TARGET_PATTERN).alias("writes"),
        )

    normalized_sql = _normalize_identifiers(replace_literals(strip_comments(sql), " "))
    # Bind the SQL to a lambda variable so that it is normalized only once.
    return F.get(
        F.transform(F.array_compact(F.array(normalized_sql)), extract_access), 0
    )


def lineage_closure(scripts: DataFrame) -> DataFrame:
    """Return the transitive closure of table lineage, with the minimum hop count and a cycle flag for each pair."""
    paths = shortest_paths(
        table_lineage(scripts).selectExpr("source_table AS src", "target_table AS dst")
    )
    reverse_paths = paths.selectExpr("dst AS src", "src AS dst", "true AS returns")
    return paths.join(reverse_paths, ["src", "dst"], "left").selectExpr(
        "src AS source_table",
        "dst AS downstream_table",
        "hops",
        "returns IS NOT NULL AS in_cycle",
    )


def _normalize_identifiers(sql: ColumnOrName) -> Column:
    return F.replace(ascii_lower(sql), F.lit("`"))


def _extract_tables(sql: ColumnOrName, pattern: str) -> Column:
    return F.array_distinct(extract_all_matches(sql, pattern, 1))
