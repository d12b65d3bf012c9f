"""General-purpose column expressions for strings and memory sizes."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MEMORY_SIZE_PATTERN = r"\A([0-9]+)([KMGkmg]?)\z"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(as_column(text), F.lit(""))


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove ``prefix`` from a string that is known to start with it."""
    return F.substr(text, F.lit(len(prefix) + 1))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip_space(text: ColumnOrName) -> Column:
    """Trim ASCII whitespace from both ends."""
    return F.btrim(text, F.lit(string.whitespace))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def mask_digits(text: ColumnOrName) -> Column:
    """Replace each sequence of ASCII digits with ``#`` so that messages from the same template compare equal."""
    return F.regexp_replace(text, "[0-9]+", "#")


def concat_distinct_ordered(
    order_by: ColumnOrName, text: ColumnOrName, separator: str = ""
) -> Column:
    """Concatenate a group's ``text`` values sorted by ``order_by``, deduplicating on ``(order_by, text)``."""
    sorted_parts = F.sort_array(
        F.collect_set(F.struct(order_by, as_column(text).alias("piece")))
    )
    return F.array_join(sorted_parts["piece"], separator)


def parse_memory_bytes(size: ColumnOrName) -> Column:
    """Parse a size such as ``512m``, ``2G`` or ``4096`` into bytes. Return null on invalid input or 64-bit overflow."""
    amount = F.regexp_extract(size, _MEMORY_SIZE_PATTERN, 1).try_cast("bigint")
    unit = F.upper(F.regexp_extract(size, _MEMORY_SIZE_PATTERN, 2))
    factor = (
        F.when(unit == "K", 1 << 10)
        .when(unit == "M", 1 << 20)
        .when(unit == "G", 1 << 30)
        .otherwise(1)
    )
    return F.try_multiply(amount, factor)
