"""Tests for the production queries and corpus pipeline on sample, empty and edge-case tables."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobdeck.definitions import definition
from jobdeck.llm import queries
from jobdeck.sources.tables import table_path
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm import corpus


def chat_digests(spark, data_dir):
    return queries.chat_digests(queries.read(spark, data_dir, "conversations"))


QUERIES_WITH_REFERENCE = [
    queries.exact_copies,
    queries.repeated_passages,
    queries.common_lines,
    queries.near_copies,
    chat_digests,
]
OTHER_QUERIES = [
    queries.token_round_trips,
    queries.quality_scores,
    queries.model_scores,
    queries.vector_groups,
    queries.packed_pieces,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, samples):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(table_path(samples["sf0.001"], table)).empty_table(),
            table_path(corpus_dir, table),
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_sql(spark, samples, query):
    assert assert_matches_sql(
        query(spark, samples["sf0.01"]), samples["sf0.01"], definition(query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE + OTHER_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_REFERENCE[:4], *OTHER_QUERIES[:3], queries.packed_pieces]
)
def test_preserves_rows_with_same_doc_id_and_different_text(
    spark, samples, tmp_path, query
):
    texts = [
        corpus.generate_text(1, 80),
        corpus.generate_text(2, 80),
        corpus.generate_text(1, 81),
        corpus.generate_text(2, 80),
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": [1, 1, 1, 2, 2], "text": texts}),
        table_path(tmp_path, "documents"),
    )
    shutil.copy(table_path(samples["sf0.001"], "labels"), tmp_path)
    assert sorted(row.doc_id for row in query(spark, str(tmp_path)).collect()) == [
        1,
        1,
        1,
        2,
        2,
    ]


def test_each_stage_consumes_previous_stage_output(spark, samples, tmp_path):
    data_dir = samples["sf0.001"]
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == queries.read(spark, data_dir, "documents").schema
        for df in stage_dfs
    )
    quality_filtered, exact_deduped, near_deduped, substring_deduped = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert set(quality_filtered) == {
        row.doc_id
        for row in queries.quality_scores(spark, data_dir)
        .filter("predicted = 1")
        .collect()
    }
    assert (
        set(exact_deduped)
        == {
            keep_id
            for _, keep_id, _ in corpus.find_exact_duplicate_groups(
                quality_filtered.items()
            )
        }
        < set(quality_filtered)
    )
    assert set(near_deduped) == {
        root for _, _, root, _ in corpus.find_jaccard_groups(exact_deduped.items())
    }
    expected_words = {
        doc_id: remaining_words
        for doc_id, _, remaining_words in corpus.remove_repeated_ngrams(
            near_deduped.items()
        )
        if remaining_words
    }
    assert {
        doc_id: corpus.words(text) for doc_id, text in substring_deduped.items()
    } == expected_words
    assert stage_dfs[-1].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert {row.doc_id for row in packed_df.collect()} == set(substring_deduped)


SHARED = corpus.generate_text("shared", 60)
BASE = corpus.generate_text("base", 200)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, f"first\n{SHARED}"),
    (4, f"{SHARED} {corpus.generate_text('long', 50_000)}"),
    (5, BASE),
    (6, f"{BASE} more"),
    (7, " twice "),
    (7, " twice "),
    (None, "no id"),
]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_exact_copies, [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[2:7]]),
        (corpus_pipeline.drop_near_copies, [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[6]]),
        (
            corpus_pipeline.cut_repeated_passages,
            [
                *EDGE_CASE_ROWS[:2],
                (3, "first\n"),
                (4, corpus.generate_text("long", 50_000)),
                (6, "more"),
                *EDGE_CASE_ROWS[6:8],
            ],
        ),
    ],
)
def test_dedup_stage_handles_edge_cases_and_preserves_columns(spark, stage, expected):
    docs_df = corpus.make_docs_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, "unused")
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df,
        [(*row, *["other"] * len(corpus.CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_quality_filter_and_sequence_packing_handle_edge_cases(spark, samples):
    docs_df = corpus.make_docs_df(spark, EDGE_CASE_ROWS)
    data_dir = samples["sf0.001"]
    scores = queries.quality_classifier(spark, data_dir).probabilities(
        [(text or "").encode() for _, text in EDGE_CASE_ROWS]
    )
    expected_rows = [
        row
        for row, score in zip(EDGE_CASE_ROWS, scores)
        if score >= queries.MIN_QUALITY
    ]
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs_df, data_dir)
    assert_rows(
        filtered_df,
        [
            (*row, *["other"] * len(corpus.CONFLICTING_COLUMN_NAMES))
            for row in expected_rows
        ],
    )
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "piece = 0"
    )
    assert_rows(
        first_pieces_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS[:-1]]
    )
