"""Column expressions for SQL text that distinguish string literals, quoted identifiers and comments from code.

The patterns behave identically in Java and Python, so the job runner and the script analyses split scripts at the
same boundaries. An unterminated quote or comment extends to the end of the text. Quantifiers are possessive, so
matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobdeck.functions.properties import SETTING_PREFIX, VARIABLE_PREFIX
from jobdeck.functions.values import (
    ColumnOrName,
    extract_all_matches,
    normalize_whitespace,
    strip_space,
)

LITERAL_PATTERN = r"""'(?:[^'\\]++|\\.?+)*+'?+|"(?:[^"\\]++|\\.?+)*+"?+"""
QUOTED_IDENTIFIER_PATTERN = r"`[^`]*+`?+"
COMMENT_PATTERN = r"--[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?+"
STATEMENT_PATTERN = (
    rf"""(?s)(?:[^;'"`]++|{LITERAL_PATTERN}|{QUOTED_IDENTIFIER_PATTERN})++"""
)

# Matches ${name}, ${hivevar:name} or ${hiveconf:name}. Captures the namespace and the name.
PLACEHOLDER_PATTERN = r"\$\{(?:(hivevar|hiveconf):)?([A-Za-z0-9_.]++)\}"

_NON_COMMENT_DASH_OR_SLASH_PATTERN = r"-(?!-)|/(?!\*)"


def strip_comments(sql: ColumnOrName, backticks_quote: bool = True) -> Column:
    """Replace each comment with a single space."""
    code_pattern = (
        rf"""[^'"`/-]++|{QUOTED_IDENTIFIER_PATTERN}"""
        if backticks_quote
        else r"""[^'"/-]++"""
    )
    next_comment_pattern = rf"(?s)\G((?:{code_pattern}|{LITERAL_PATTERN}|{_NON_COMMENT_DASH_OR_SLASH_PATTERN})*+)(?:{COMMENT_PATTERN})"
    return F.regexp_replace(sql, next_comment_pattern, "$1 ")


def replace_literals(sql_without_comments: ColumnOrName, replacement: str) -> Column:
    """Replace each string literal outside backtick-quoted identifiers."""
    next_literal_pattern = (
        rf"""(?s)\G((?:[^'"`]++|{QUOTED_IDENTIFIER_PATTERN})*+)(?:{LITERAL_PATTERN})"""
    )
    return F.regexp_replace(
        sql_without_comments, next_literal_pattern, f"$1{replacement}"
    )


def split_statements(sql: ColumnOrName) -> Column:
    """Split a script into trimmed, non-empty statements with comments removed."""
    return F.array_remove(
        F.transform(
            extract_all_matches(strip_comments(sql), STATEMENT_PATTERN), strip_space
        ),
        "",
    )


def mask_constants(sql: ColumnOrName) -> Column:
    """Strip comments, normalize whitespace and replace each string literal, number or list of them with ``?``."""
    masked = F.regexp_replace(
        strip_comments(sql, backticks_quote=False),
        rf"(?s){LITERAL_PATTERN}|(?<!\w)\d++(?!\w)",
        "?",
    )
    return F.regexp_replace(normalize_whitespace(masked), r"\?(?: ?, ?\?)++", "?")


def placeholder_key(placeholder: ColumnOrName) -> Column:
    """Return the job property key for a ``PLACEHOLDER_PATTERN`` match, such as ``hivevar.dt`` for ``${dt}``."""
    is_setting = F.regexp_extract(placeholder, PLACEHOLDER_PATTERN, 1) == "hiveconf"
    prefix = F.when(is_setting, SETTING_PREFIX).otherwise(VARIABLE_PREFIX)
    return F.concat(prefix, F.regexp_extract(placeholder, PLACEHOLDER_PATTERN, 2))
