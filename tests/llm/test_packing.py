"""Test that sequence packing preserves all tokens, leaves no gaps and improves on best-fit bin packing."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobdeck.llm import bpe, packing, queries
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import make_docs_df, drop_null_ids, make_doc_rows, generate_text


def test_sequences_contain_each_document_chunk_exactly_once(spark, crowded):
    rows = make_doc_rows(
        [
            *(generate_text(i, i % 40) for i in range(120)),
            "a " * 63,
            "a " * 64,
            "a " * 127,
        ]
    )
    tokenizer, expected = Tokenizer.from_file(queries.tokenizer_path()), []
    for doc_id, text in drop_null_ids(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        ]

    chunks_df = packing.split_into_chunks(
        bpe.encode(make_docs_df(spark, rows), queries.tokenizer_path()),
        capacity=64,
        end_id=1,
    )
    packed_df = packing.pack(chunks_df, capacity=64, shard_pieces=100)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length"),
        [(*row[:3], len(row[3])) for row in expected],
    )
    chunk_counts = Counter()
    for sequence in packing.build_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) <= 64 and sequence.offsets[0] == 0
        chunk_counts.update(
            zip(
                sequence.doc_ids,
                (
                    tuple(chunk.tolist())
                    for chunk in np.split(ids, sequence.offsets[1:])
                ),
            )
        )
    assert chunk_counts == Counter((row[0], row[3]) for row in expected)


def test_chunks_with_invalid_lengths_are_kept_unassigned(spark):
    rows = [(None, 1, 9), (-1, 2, 9), (11, 3, 9), (10, 4, 9), (0, 5, 9)]
    chunks_df = make_df(spark, "length INT, row INT, offset INT", rows)
    unassigned = [(None, 1, None, None), (-1, 2, None, None), (11, 3, None, None)]
    assert_rows(
        packing.pack(chunks_df, capacity=10),
        [*unassigned, (10, 4, 0, 0), (0, 5, 0, 10)],
    )


def test_packing_is_unchanged_when_shards_share_a_task(spark, monkeypatch):
    chunks_df = spark.range(0, 300, 1, 3).selectExpr("id", "1 + id * 7 % 20 AS length")
    expected = packing.pack(chunks_df, capacity=32, shard_pieces=40).collect()
    monkeypatch.setattr(packing, "_MAX_TASKS", 3)
    assert_rows(
        packing.pack(chunks_df, capacity=32, shard_pieces=40),
        list(map(tuple, expected)),
    )


@pytest.mark.parametrize(
    ("lengths", "capacity"),
    [([3, 3, 2, 2, 2, 2], 7), ([5, 4, 3, 3, 3, 2], 10), ([9, 9, 4, 4, 4, 4, 3, 3], 20)],
)
def test_swaps_save_one_bin_over_best_fit(lengths, capacity):
    assert packing.best_fit(np.array(lengths), capacity).max() == 2
    assert (
        np.bincount(
            packing.pack_lengths(np.array(lengths), capacity, 4), lengths
        ).tolist()
        == [capacity] * 2
    )


@pytest.mark.parametrize("seed", range(5))
def test_local_search_respects_capacity_and_beats_best_fit_on_hard_inputs(seed):
    lengths = np.random.default_rng(seed).integers(200, 450, 400)
    bins = packing.pack_lengths(lengths, 1000, 4)
    assert (
        np.bincount(bins, lengths).max() <= 1000
        and bins.max() < packing.best_fit(lengths, 1000).max()
    )


def test_sequence_count_is_near_optimal_on_sample_corpus(spark, samples):
    sequence_lengths = (
        queries.packed_pieces(spark, samples["sf0.1"])
        .groupBy("sequence_id")
        .sum("length")
        .toPandas()
        .iloc[:, 1]
    )
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) < 1.001 * sequence_lengths.sum() / 4096
    )
