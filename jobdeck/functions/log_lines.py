"""Column expressions for parsing raw job log lines.

A header line has the format ``2025-03-04 01:02:03.456 WARN message`` and starts a log entry. Any other line,
including one with an invalid date, is a continuation of the previous entry.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobdeck.functions.values import ColumnOrName, as_column

LEVELS = ("INFO", "WARN", "ERROR")
MASK = "***"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_TIMESTAMP_LENGTH = 23

# Prefixes that precede a password in logged argument lists and connection URLs.
_PASSWORD_PREFIXES = ("-p, ", "password=")
_LOGGED_PASSWORD_PATTERN = rf"({'|'.join(_PASSWORD_PREFIXES)})[^,;\] ]+"


def parse_header_timestamp(
    line: ColumnOrName, levels: Sequence[str] = LEVELS
) -> Column:
    """Return the timestamp of a header line whose log level is in ``levels``, or null for any other line."""
    matches_header = as_column(line).rlike(
        rf"\A{_TIMESTAMP_PATTERN} (?:{'|'.join(levels)}) "
    )
    return F.when(
        matches_header,
        F.substring(line, 1, _TIMESTAMP_LENGTH).try_cast("timestamp_ntz"),
    )


def is_header_line(line: ColumnOrName, levels: Sequence[str] = LEVELS) -> Column:
    return parse_header_timestamp(line, levels).isNotNull()


def parse_header_level(header_line: ColumnOrName) -> Column:
    return F.rtrim(
        F.substring(header_line, _TIMESTAMP_LENGTH + 2, max(map(len, LEVELS)))
    )


def parse_header_message(header_line: ColumnOrName) -> Column:
    return F.substr(
        header_line, F.length(parse_header_level(header_line)) + (_TIMESTAMP_LENGTH + 3)
    )


def mask_logged_passwords(line: ColumnOrName) -> Column:
    line = as_column(line)
    has_password_prefix = reduce(or_, map(line.contains, _PASSWORD_PREFIXES))
    return F.when(
        has_password_prefix,
        F.regexp_replace(line, _LOGGED_PASSWORD_PATTERN, f"$1{MASK}"),
    ).otherwise(line)
