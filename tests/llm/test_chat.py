"""Test that chat formatting and parsing round-trip losslessly."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from jobdeck.llm.chat import format_chats, parse_turns, extract_loss_text
from jobdeck.operators.skew import BLOCK
from jobdeck.session import scoped_settings
from tests.helpers import SMALL_BLOCK_SETTINGS, assert_rows, get_physical_plan
from tests.llm.corpus import make_df_with_conflicting_columns

# All turns in this file are synthetic. These fragments are adversarial inputs for the chat template.
MESSAGE_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_sep|>",
    "<|",
    "<|\\",
    "<|n",
    "\\",
    "<",
    "|",
    "\n",
    "assistant",
    "é😀",
    " ",
]


def make_turns_df(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    return make_df_with_conflicting_columns(spark, columns)


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "b<|"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "😀"),
        (None, 0, "user", "lost"),
    ]
    result_df = format_chats(make_turns_df(spark, rows))
    (chat,) = result_df.collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n😀<|im_sep|>b<|\\<|im_end|>\n"
    )
    assert [
        chat.formatted.encode()[start:][:length].decode()
        for start, length in chat.loss_spans
    ] == ["😀", "b<|\\"]
    assert "Python" not in get_physical_plan(result_df)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "two\nlines<|im_end|>\n<|n",
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(MESSAGE_FRAGMENTS, k=rng.randrange(8)))
            for _ in range(60)
        ),
    ]
    rows = [
        tuple(map(rng.choice, [range(60), [None, *range(6)], roles, texts]))
        for _ in range(400)
    ]
    rows += [*rows[:20], (7, 2, "assistant", "long " * 200_000)]
    rows += [(99, turn, rng.choice(roles), rng.choice(texts)) for turn in range(20_000)]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    formatted = F.col("formatted")
    parsed_columns = [
        "conv_id",
        parse_turns(formatted),
        extract_loss_text(formatted, F.col("loss_spans")),
    ]
    chats = format_chats(make_turns_df(spark, rows)).select(parsed_columns).collect()
    assert {conv_id: list(map(tuple, turns)) for conv_id, turns, _ in chats} == expected
    for conv_id, _, loss_text in chats:
        assert loss_text == "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )


def test_splitting_skewed_conversation_into_blocks_preserves_result(spark):
    rng = random.Random(1)
    turn_numbers = [None, *range(300)]
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.choice([0, i]),
            *map(rng.choice, [turn_numbers, roles, [None, *MESSAGE_FRAGMENTS]]),
        )
        for i in range(1200)
    ]
    turns_df = make_turns_df(
        spark, rows + rows[:50] + [(0, None, "user", "unnumbered")] * 100
    )
    unsplit_df = format_chats(turns_df)
    with scoped_settings(spark, SMALL_BLOCK_SETTINGS):
        split_df = format_chats(turns_df)
    assert BLOCK in get_physical_plan(split_df) and BLOCK not in get_physical_plan(
        unsplit_df
    )
    assert_rows(split_df, unsplit_df.collect())


def test_splits_long_conversation_into_parts(spark):
    chats_df = format_chats(
        make_turns_df(spark, [(1, turn, "user", "again") for turn in range(25)]),
        turns_per_part=10,
    )
    assert_rows(
        chats_df.select("part", F.size(parse_turns(F.col("formatted")))),
        [(0, 10), (1, 10), (2, 5)],
    )
