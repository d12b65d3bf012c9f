"""Naive reference implementations of the text analyses that scan character by character instead of matching patterns."""

import re
import string
from collections import Counter, defaultdict

_WHITESPACE = " \t\f"
_SECRET_OR_VOLATILE = {"working.dir", "passowrd", "password"}
_PLACEHOLDER = re.compile(r"\$\{(hivevar:|hiveconf:|)([A-Za-z0-9_.]+)\}")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def group_props_by_run(props: list[dict]) -> dict[int, dict[str, str]]:
    props_by_run = defaultdict(dict)
    for row in props:
        props_by_run[row["run_id"]][row["prop_key"]] = row["prop_value"]
    return dict(props_by_run)


def parse_properties(body: str | None) -> dict[str, str] | None:
    if body is None:
        return None
    entries, logical_line = [], None
    for line in [*re.split("\r\n|\r|\n", body), ""]:
        line = line.lstrip(_WHITESPACE)
        if logical_line is None and line[:1] in ("", "#", "!"):
            continue
        has_continuation = (len(line) - len(line.rstrip("\\"))) % 2 == 1
        logical_line = (logical_line or "") + (line[:-1] if has_continuation else line)
        if not has_continuation:
            entries.append(logical_line)
            logical_line = None
    try:
        return dict(_parse_entry(entry) for entry in entries if entry)
    except ValueError:
        return None


def _parse_entry(entry: str) -> tuple[str, str]:
    key_end = 0
    while key_end < len(entry) and entry[key_end] not in "=:" + _WHITESPACE:
        key_end += 2 if entry[key_end] == "\\" else 1
    value = entry[key_end:].lstrip(_WHITESPACE)
    if value[:1] in ("=", ":"):
        value = value[1:].lstrip(_WHITESPACE)
    return _unescape(entry[:key_end]), _unescape(value)


def _unescape(text: str) -> str:
    decoded, chars = [], iter(text)
    for char in chars:
        if char != "\\":
            decoded.append(char)
        elif (escaped := next(chars)) != "u":
            decoded.append(
                {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}.get(escaped, escaped)
            )
        else:
            digits = [next(chars, "?") for _ in range(4)]
            if not set(digits) <= set(string.hexdigits):
                raise ValueError(text)
            decoded.append(chr(int("".join(digits), 16)))
    return (
        "".join(decoded).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def scan_sql(text: str, quotes: str = "'\"`") -> list[tuple[str, str]]:
    """Tokenize SQL into (kind, text) pairs of kind literal, name, comment or code. Code tokens are one character."""
    tokens, start = [], 0
    while start < len(text):
        kind, end = "code", start + 1
        if text[start] in quotes:
            kind = "name" if text[start] == "`" else "literal"
            while end < len(text) and text[end] != text[start]:
                end += 2 if text[end] == "\\" and kind == "literal" else 1
            end += 1
        elif text.startswith("--", start):
            kind = "comment"
            end = (text + "\n").index("\n", start)
        elif text.startswith("/*", start):
            kind = "comment"
            end = (text + " */").index("*/", start + 2) + 2
        tokens.append((kind, text[start:end]))
        start = end
    return tokens


def statements(text: str | None, blanked: tuple[str, ...] = ("comment",)) -> list[str]:
    raw_statements = [""]
    for kind, token in scan_sql(text or ""):
        if (kind, token) == ("code", ";"):
            raw_statements.append("")
        else:
            raw_statements[-1] += " " if kind in blanked else token
    return [
        trimmed
        for statement in raw_statements
        if (trimmed := statement.strip(string.whitespace))
    ]


def fingerprint(query: str) -> str:
    text = "".join(
        {"literal": "?", "comment": " "}.get(kind, token)
        for kind, token in scan_sql(query, "'\"")
    )
    text = re.sub(
        "[A-Za-z0-9_]+",
        lambda match: "?" if match[0].isdigit() else match[0].lower(),
        text,
    )
    return re.sub(r"\?( *, *\?)+", "?", re.sub(r"(?a)\s+", " ", text).strip(" "))


def extract_tables_by_statement(sql: str | None) -> list[tuple[set[str], set[str]]]:
    """Return the source and target tables of each statement."""
    write_keywords = "insert into|insert into table|insert overwrite table|create table|create table if not exists"
    tables = []
    for statement in statements(sql, blanked=("comment", "literal")):
        text = re.sub(r"(?a)\s+", " ", statement.replace("`", "").translate(_TO_LOWER))
        tables.append(
            [
                set(re.findall(rf"(?a)\b(?=(?:{keywords}) (\w+\.\w+))", text))
                for keywords in ("from|join", write_keywords)
            ]
        )
    return tables


def extract_sources_and_targets(sql: str | None) -> list[set[str]]:
    return [
        set().union(*(tables[side] for tables in extract_tables_by_statement(sql)))
        for side in (0, 1)
    ]


def get_latest_uploads(
    uploads: list[dict], id_column: str, *key_columns: str
) -> dict[tuple, dict]:
    sorted_uploads = sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload[id_column])
    )
    return {
        tuple(upload[column] for column in key_columns): upload
        for upload in sorted_uploads
    }


def build_lineage_edges(scripts: list[dict]) -> set[tuple[int, str, str]]:
    return {
        (script["script_id"], source, target)
        for script in get_latest_uploads(
            scripts, "script_id", "project", "script_path"
        ).values()
        for sources, targets in extract_tables_by_statement(script["body"])
        for source in sources
        for target in targets
    }


def compute_shortest_distances(edges) -> dict[tuple, int]:
    """Return the shortest path length from each node to every other reachable node, using breadth-first search."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for source in list(adjacency):
        visited, frontier, distance = {source}, {source}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited |= frontier
            distance += 1
            distances |= {(source, target): distance for target in frontier}
    return distances


def count_undefined_variables(text: str, props: dict[str, str]) -> Counter:
    undefined_counts = Counter()
    for match in _PLACEHOLDER.finditer(text):
        namespace = "(?:hiveconf:)?" if match[1] == "hiveconf:" else "hivevar:"
        assignment = re.search(
            rf"(?a)\b[Ss][Ee][Tt]\s+{namespace}{re.escape(match[2])}\s*=",
            text[: match.start()],
        )
        if not assignment and _get_placeholder_key(match) not in {
            *props,
            "hiveconf.mapred.job.name",
        }:
            undefined_counts[_get_placeholder_key(match)] += 1
    return undefined_counts


def resolve(
    key: str, props: dict[str, str], ancestors: tuple[str, ...] = ()
) -> tuple[str, str | None, int | None]:
    """Resolve a variable recursively and return its status, value and nesting depth."""
    if key in ancestors:
        return "cycle", None, None
    if key not in props:
        return "undefined", None, None
    resolved = {
        match[0]: resolve(_get_placeholder_key(match), props, (*ancestors, key))
        for match in _PLACEHOLDER.finditer(props[key])
    }
    for error_status in ("cycle", "undefined"):
        if any(status == error_status for status, _, _ in resolved.values()):
            return error_status, None, None
    depth = max((depth + 1 for _, _, depth in resolved.values()), default=0)
    return (
        "ok",
        _PLACEHOLDER.sub(lambda match: resolved[match[0]][1], props[key]),
        depth,
    )


def render(text: str | None, props: dict[str, str]) -> tuple[str, str | None]:
    """Return the resolution status and the SQL with variables substituted and passwords masked."""
    variables = dict(props)
    statuses = set()
    rendered = []

    def substitute(match: re.Match) -> str:
        status, value, _ = resolve(_get_placeholder_key(match), variables)
        statuses.add(status)
        return value if status == "ok" else match[0]

    for statement in statements(text):
        rendered.append(_PLACEHOLDER.sub(substitute, statement))
        lhs, separator, value = rendered[-1].partition("=")
        if separator and re.match(r"(?ai)set\s", lhs):
            name = lhs[3:].strip(string.whitespace)
            namespace = "hivevar" if name.startswith("hivevar:") else "hiveconf"
            variables[f"{namespace}.{name.removeprefix(f'{namespace}:').strip()}"] = (
                value.strip(string.whitespace)
            )
    sql = ";\n".join(rendered)
    for password in filter(None, [props.get("passowrd"), props.get("password")]):
        sql = sql.replace(password, "***")
    return (
        (min(statuses - {"ok"}, default="ok"), sql) if rendered else ("no_text", None)
    )


def _get_placeholder_key(match: re.Match) -> str:
    return ("hiveconf." if match[1] == "hiveconf:" else "hivevar.") + match[2]


def find_overrides(
    file_props: dict[str, str], run_props: dict[str, str]
) -> list[tuple]:
    overrides = []
    for key in (file_props.keys() | run_props.keys()) - _SECRET_OR_VOLATILE:
        if key not in file_props or key not in run_props:
            overrides.append(
                (
                    key,
                    "added" if key in run_props else "removed",
                    file_props.get(key),
                    run_props.get(key),
                )
            )
        elif file_props[key] != run_props[key] and "${flow." not in file_props[key]:
            overrides.append((key, "changed", file_props[key], run_props[key]))
    return overrides


def edit_distance(left: str, right: str) -> int:
    left = left.translate(_TO_LOWER)
    right = right.translate(_TO_LOWER)
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[index + 1] + 1,
                    previous_row[index] + (left_char != right_char),
                )
            )
    return row[-1]
