"""Column expressions for parsing Java-style properties files.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobdeck.functions.values import ColumnOrName, extract_all_matches, as_column

# Key prefixes of SQL settings, SQL variables, SQL client flags and Spark flags.
SETTING_PREFIX = "hiveconf."
VARIABLE_PREFIX = "hivevar."
CLIENT_FLAG_PREFIX = "params."
SPARK_FLAG_PREFIX = "sparkconf."

# Keys that hold a database password. The misspelling is intentional: existing job files use it.
PASSWORD_KEYS = ("passowrd", "password")

_UNNORMALIZED_NEWLINE_PATTERN = r"\r\n?+[ \t\f]*+|\n[ \t\f]++"
_COMMENT_OR_ENTRY_PATTERN = r"(?s)[#!][^\n]*+|((?:[^\\\n]++|\\.)++)"
_KEY_VALUE_PATTERN = r"(?s)\A((?:[^\\=: \t\f]++|\\.)*+)[ \t\f]*+[=:]?+[ \t\f]*+(.*+)"
_MALFORMED_ESCAPE_PATTERN = r"\A(?:[^\\]++|\\[^u]|\\u\p{XDigit}{4})*+\\u"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = r"\A\\u[dD][89a-fA-F]\p{XDigit}{2}\z"
_ESCAPE_OR_TEXT_PATTERN = (
    rf"(?s){_SURROGATE_PAIR_PATTERN}|\\u\p{{XDigit}}{{4}}|\\[^u]|[^\\]++"
)


def split_entries(body: ColumnOrName) -> Column:
    """Split a file into still-escaped entries, dropping comments and blank lines and joining continuation lines."""
    text = F.regexp_replace(
        F.concat(F.lit("\n"), as_column(body), F.lit("\n")),
        _UNNORMALIZED_NEWLINE_PATTERN,
        "\n",
    )
    entries = F.transform(
        extract_all_matches(text, _COMMENT_OR_ENTRY_PATTERN, 1),
        lambda entry: F.replace(entry, F.lit("\\\n")),
    )
    return F.array_remove(entries, "")


def is_unparseable(body: ColumnOrName) -> Column:
    r"""Whether the body is null or has an entry with a ``\u`` that lacks its four hex digits."""
    body = as_column(body)
    has_malformed_escape = F.exists(
        split_entries(body), lambda entry: entry.rlike(_MALFORMED_ESCAPE_PATTERN)
    )
    return F.when(body.contains("\\u"), has_malformed_escape).otherwise(body.isNull())


def parse_entry_key(entry: ColumnOrName) -> Column:
    return _extract_and_unescape(as_column(entry), 1)


def parse_entry_value(entry: ColumnOrName) -> Column:
    return _extract_and_unescape(as_column(entry), 2)


def _extract_and_unescape(entry: Column, group: int) -> Column:
    raw = F.regexp_extract(entry, _KEY_VALUE_PATTERN, group)
    decoded = F.array_join(
        F.transform(extract_all_matches(raw, _ESCAPE_OR_TEXT_PATTERN), _unescape_token),
        "",
    )
    return F.when(entry.contains("\\"), decoded).otherwise(raw)


def _unescape_token(piece: Column) -> Column:
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(piece.rlike(_LONE_SURROGATE_PATTERN), "\N{REPLACEMENT CHARACTER}")
        .when(
            piece.startswith("\\u"),
            F.decode(F.unhex(F.replace(piece, F.lit("\\u"))), "UTF-16BE"),
        )
        .otherwise(F.translate(F.substr(piece, F.lit(2)), "tnrf", "\t\n\r\f"))
    )
