"""Single-node reference SQL that defines the expected output of each report.

Each package keeps one DuckDB query per report in its ``definitions`` directory. The queries favor readability over
scalability, and the tests compare the Spark jobs against them. A ``-- uses: a, b`` directive on the first line makes
other definitions available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/definitions/*.sql")
}
_USES_DIRECTIVE_PATTERN = re.compile(r"-- uses: (.+)")


def is_defined(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the self-contained reference query for ``name``, which reads views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = _USES_DIRECTIVE_PATTERN.match(sql)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{definition(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
