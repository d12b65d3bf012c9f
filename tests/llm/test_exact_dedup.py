"""Test exact deduplication against a brute-force reference."""

import hashlib

import pytest

from jobdeck.llm.exact_dedup import exact_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_docs_df,
    find_exact_duplicate_groups,
    make_doc_rows,
    generate_text,
)

LONG_TEXT = generate_text("long", 200_000)
ROWS = make_doc_rows(
    [
        "a b",
        "ab",
        "a\tb",
        "a b",
        "A b",
        "é😀",
        "é 😀",
        LONG_TEXT,
        LONG_TEXT + " ",
        LONG_TEXT + ".",
        *["hot"] * 40,
    ]
)


@pytest.mark.parametrize("hash_bits", [128, 4, 0])
def test_hash_collisions_do_not_affect_groups(spark, crowded, hash_bits):
    result_df = exact_duplicates(make_docs_df(spark, ROWS), hash_bits=hash_bits)
    assert_rows(
        result_df.select("doc_id", "keep_id", "group_size"),
        find_exact_duplicate_groups(ROWS),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    digest = hashlib.sha256(b"ab").hexdigest()
    result_df = exact_duplicates(
        make_docs_df(spark, [(1, "ab"), (3, "a b"), (2, "ab\n")])
    )
    assert_rows(
        result_df, [(doc_id, 2, 3, doc_id == 2, digest) for doc_id in (1, 2, 3)]
    )


def test_whitespace_is_significant_when_ignore_is_none(spark):
    result_df = exact_duplicates(
        make_docs_df(spark, [(1, "ab"), (2, "a b"), (3, "ab")]), ignore=None
    )
    assert_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])
