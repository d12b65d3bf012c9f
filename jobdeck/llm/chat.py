"""Format conversations as training examples with a loss mask, using only built-in Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive turns with
the same role share a message, with their texts separated by ``<|im_sep|>``. Every ``<|`` in a role or text is escaped
by appending a backslash, so content cannot be mistaken for a marker and the turns can be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.operators.skew import BLOCK, GROUP, Probe

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"

_MARKER_PREFIX = "<|"
_ESCAPED_MARKER_PREFIX = "<|\\"
_ESCAPED_ROLE_NEWLINE = "<|n"

# A segment of consecutive turns: its first and last message headers, text without the outer markers, and loss spans.
_SEGMENT_SCHEMA = "STRUCT<first: STRING, last: STRING, text: STRING, spans: ARRAY<STRUCT<start: INT, length: INT>>>"
_TURNS_PER_SEGMENT = 128

_EXAMPLE_KEY_COLUMNS = ["conv_id", "part"]
_TURN_ORDER_COLUMNS = ["unnumbered", "turn"]


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the zero-based ``start`` and the
    ``length``, in UTF-8 bytes, of each ``trained_role`` text. To handle skew, a conversation with a large share of all
    turns is sorted and formatted in blocks across many tasks, and only the resulting texts are concatenated. It still
    becomes one example, stored in a single value, unless ``turns_per_part`` splits it by turn number. Set that option
    if conversations can grow without bound.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped, other columns
    are ignored, and empty input produces no rows.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    normalized_turns = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        part.alias("part"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return _build_example_segments(normalized_turns, trained_role).select(
        *_EXAMPLE_KEY_COLUMNS,
        F.concat("first", "text", F.lit(MESSAGE_END)).alias("formatted"),
        _shift_spans(F.col("spans"), F.octet_length("first")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = _unescape(
            F.replace(message[0], F.lit(_ESCAPED_ROLE_NEWLINE), F.lit("\n"))
        )
        texts = F.split(
            F.substring_index(message[1], MESSAGE_END, 1), re.escape(TURN_SEPARATOR)
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(MESSAGE_START)), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated in order."""

    def extract_spans(data: Column) -> Column:
        texts = F.transform(
            loss_spans,
            lambda span: F.substring(data, span["start"] + 1, span["length"]),
        )
        return F.array_join(F.transform(texts.cast("array<string>"), _unescape), "")

    # Passing the bytes as an argument copies them once instead of once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _build_example_segments(turns: DataFrame, trained_role: str) -> DataFrame:
    """Build one segment per example. Only examples too large for a single task need a second shuffle."""
    boundaries = Probe.of(
        turns.select(*_EXAMPLE_KEY_COLUMNS, *_TURN_ORDER_COLUMNS)
    ).cuts(_EXAMPLE_KEY_COLUMNS, _TURN_ORDER_COLUMNS)
    if boundaries is None:
        return _aggregate_segments(turns, _EXAMPLE_KEY_COLUMNS, trained_role)
    turns = boundaries.assign(turns)
    block = F.struct(BLOCK, F.struct("first", "last", "text", "spans").alias("stretch"))
    skewed_segments = (
        _aggregate_segments(
            turns.filter(F.isnotnull(GROUP)),
            [*_EXAMPLE_KEY_COLUMNS, BLOCK],
            trained_role,
        )
        .groupBy(_EXAMPLE_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(block)).alias("blocks"))
        .select(
            *_EXAMPLE_KEY_COLUMNS, F.inline(F.array(_merged(F.col("blocks.stretch"))))
        )
    )
    return _aggregate_segments(
        turns.filter(F.isnull(GROUP)), _EXAMPLE_KEY_COLUMNS, trained_role
    ).union(skewed_segments)


def _aggregate_segments(
    turns: DataFrame, keys: list[str], trained_role: str
) -> DataFrame:
    """Collect and sort the turns for each key, and merge them into one segment."""

    def build_segment(start: Column) -> Column:
        return _merged(
            F.transform(
                F.slice("turns", start, _TURNS_PER_SEGMENT),
                lambda turn: _turn_to_segment(turn, trained_role),
            )
        )

    # Merge in two levels to avoid copying a long conversation once per turn.
    segments = F.transform(
        F.sequence(F.lit(1), F.size("turns"), F.lit(_TURNS_PER_SEGMENT)), build_segment
    )
    return (
        turns.groupBy(keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_TURN_ORDER_COLUMNS, "role", "text"))
            ).alias("turns")
        )
        .select(*keys, F.inline(F.array(_merged(segments))))
    )


def _turn_to_segment(turn: Column, trained_role: str) -> Column:
    """Convert a single turn to a segment."""
    role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit(_ESCAPED_ROLE_NEWLINE))
    header = F.concat(F.lit(MESSAGE_START), role, F.lit("\n"))
    text = _escape(turn["text"])
    spans = F.when(
        turn["role"] == trained_role, F.array(F.struct(F.lit(0), F.octet_length(text)))
    ).otherwise(F.array())
    return F.struct(header, header, text, spans).cast(_SEGMENT_SCHEMA)


def _merged(segments: Column) -> Column:
    """Merge an array of segments into one, combining adjacent messages that have the same role."""

    def merge(left: Column, right: Column) -> Column:
        separator = (
            F.when(left["last"].isNull(), "")
            .when(left["last"] == right["first"], TURN_SEPARATOR)
            .otherwise(F.concat(F.lit(MESSAGE_END), right["first"]))
        )
        text = F.concat(left["text"], separator, right["text"])
        spans = F.concat(
            left["spans"],
            _shift_spans(
                right["spans"], F.octet_length(left["text"]) + F.octet_length(separator)
            ),
        )
        return F.struct(
            F.coalesce(left["first"], right["first"]), right["last"], text, spans
        ).cast(_SEGMENT_SCHEMA)

    return F.aggregate(
        segments,
        F.struct(F.lit(None), F.lit(None), F.lit(""), F.array()).cast(_SEGMENT_SCHEMA),
        merge,
    )


def _shift_spans(spans: Column, offset: Column) -> Column:
    return F.transform(
        spans, lambda span: span.withField("start", span["start"] + offset)
    )


def _escape(text: Column) -> Column:
    return F.replace(text, F.lit(_MARKER_PREFIX), F.lit(_ESCAPED_MARKER_PREFIX))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED_MARKER_PREFIX), F.lit(_MARKER_PREFIX))
