"""Test line deduplication against a brute-force reference."""

import random

import pytest

from jobdeck.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.helpers import assert_rows
from tests.llm.corpus import make_docs_df, make_doc_rows, remove_common_lines


def make_page_rows():
    rng = random.Random(5)

    def generate_page(page_index):
        lines = [
            f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(12))
        ]
        lines += [
            rng.choice(["Menu", " menu\r", "MENU\t"]),
            rng.choice(["É", "é"]),
            "",
            " ",
            "last",
        ]
        lines += ["in nine"] * 3 * (page_index < 9) + ["in ten"] * (page_index < 10)
        return "\n".join(rng.sample(lines, len(lines)))

    return make_doc_rows(map(generate_page, range(40)))


def check(spark, rows, min_documents, keep_first):
    docs_df = make_docs_df(spark, rows)
    result_df = apply_bitmaps(docs_df, keep_bitmaps(docs_df, min_documents, keep_first))
    assert_rows(result_df, remove_common_lines(rows, min_documents, keep_first))


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (10, True), (2, False), (1, True)]
)
def test_deduplicates_lines_across_batches_and_partitions(
    spark, crowded, min_documents, keep_first
):
    check(spark, make_page_rows(), min_documents, keep_first)


def test_handles_very_long_document(spark):
    long_text = "\n".join("menu" if i % 3 else f"own {i}" for i in range(60_000))
    check(spark, [*make_page_rows(), (10**12, long_text)], 10, False)


def test_bitmap_run_length_encodes_kept_lines(spark):
    docs_df = make_docs_df(spark, [(1, "a\nb\nx\nx\nc\nx"), (2, "X"), (3, None)])
    runs = {
        row.doc_id: list(map(tuple, row.keep_runs))
        for row in keep_bitmaps(docs_df, min_documents=2).collect()
    }
    assert runs == {1: [(0, 2), (4, 1)], 2: [], 3: [(0, 1)]}
