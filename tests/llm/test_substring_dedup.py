"""Test seed-and-extend substring deduplication against a brute-force n-gram reference."""

import pytest

from jobdeck.llm.substring_dedup import remove_repeats, find_repeats
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_docs_df,
    apply_random_edits,
    make_doc_rows,
    generate_text,
    remove_repeated_ngrams,
    words,
)


def check(spark, rows, min_words, **options):
    docs_df = make_docs_df(spark, rows)
    result = remove_repeats(
        docs_df, find_repeats(docs_df, min_words, **options)
    ).collect()
    assert sorted(
        (row.doc_id, row.n_words, words(row.text)) for row in result
    ) == sorted(remove_repeated_ngrams(rows, min_words))
    for row in result:
        assert (
            row.n_removed
            == sum(end - start for start, end in row.repeats)
            == row.n_words - len(words(row.text))
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def make_repeated_passage_rows():
    shared_passage = generate_text("passage", 60)
    intra_doc_passage = generate_text("twice", 40)
    texts = [
        f"{generate_text(i, i)} {shared_passage} {generate_text(-i, 30 - i)}"
        for i in range(1, 31)
    ]
    texts += [
        f"{generate_text(f'{size} {copy}', 20)} {generate_text(f'size {size}', size)}"
        for size in (34, 35, 36)
        for copy in "ab"
    ]
    texts += [apply_random_edits(generate_text("base", 300), 3, i) for i in range(5)]
    return make_doc_rows(
        [
            *texts,
            f"{intra_doc_passage} and {intra_doc_passage}",
            "la " * 35,
            "na " * 36,
            "a b c " * 50,
            shared_passage.upper(),
        ]
    )


def test_removes_duplicate_passages(spark):
    check(
        spark,
        [
            *make_repeated_passage_rows(),
            (
                10**12,
                f"{generate_text('long', 200_000)} {generate_text('passage', 60)} end",
            ),
        ],
        35,
    )


def test_handles_seeds_split_across_blocks_and_batches(spark, crowded):
    check(spark, make_repeated_passage_rows(), 35, block_seeds=4)


@pytest.mark.parametrize(("size", "seed_words"), [(8, 1), (8, 3), (7, 6)])
def test_handles_overlapping_matches_with_small_vocabulary(spark, size, seed_words):
    check(
        spark,
        make_doc_rows([generate_text(i, 80, 3) for i in range(25)]),
        size,
        seed_words=seed_words,
        block_seeds=50,
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = make_docs_df(
        spark,
        [(1, " é\n\na b\tc  z\n"), (2, "y a b c \n"), (3, " a\tb "), (3, "a b c")],
    )
    result_df = remove_repeats(
        docs_df, find_repeats(docs_df, min_words=3, seed_words=2)
    ).select("doc_id", "text")
    assert_rows(result_df, [(1, " é\n\nz\n"), (2, "y "), (3, " a\tb "), (3, "")])
