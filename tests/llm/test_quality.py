"""Test the compression-based quality classifier on held-out labels and edge cases."""

import pytest
from pyspark.sql import functions as F

from jobdeck.llm import quality, queries
from tests.helpers import assert_rows, make_df, get_physical_plan
from tests.llm.corpus import make_docs_df, make_doc_rows, generate_text

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def junk(seed) -> str:
    """Generate intentionally corrupted text."""
    return generate_text(seed, 100).upper().replace(" ", "!!$$ ")


def test_classifies_held_out_documents_with_calibrated_scores(spark, samples):
    labels_df = queries.read(spark, samples["sf0.1"], "labels")
    held_out = (
        queries.quality_scores(spark, samples["sf0.1"])
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positives = held_out[held_out.quality == 1]
    negatives = held_out[held_out.quality == 0]
    assert (
        positives.score.to_numpy()[:, None] > negatives.score.to_numpy()
    ).mean() > 0.98
    assert positives.predicted.mean() > 0.98 and negatives.predicted.mean() < 0.15
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    data_dir = samples["sf0.001"]
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    queries.read(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, data_dir).collect(),
    )


def test_scores_full_texts_and_edge_case_rows(spark, crowded):
    examples = [
        (doc_id, generate_text(doc_id, 100) if doc_id % 2 else junk(doc_id))
        for doc_id in range(60)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (0, None),
        (1, 7),
        (None, 1),
        (3, 1),
        (999, 0),
    ]
    classifier = quality.fit(
        make_docs_df(spark, examples * 2),
        make_df(spark, LABELS_SCHEMA, labels),
        max_examples=40,
    )
    corrupted_text = " ".join(
        [generate_text("start", 2000), *map(junk, range(100, 300))]
    )
    rows = make_doc_rows([generate_text("new", 100), junk("new"), corrupted_text])
    scores_df = quality.score(make_docs_df(spark, rows), classifier)
    scores = dict(scores_df.select("text", "score").collect())
    assert scores_df.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[generate_text("new", 100)] > 0.9
        and scores[junk("new")] < 0.1
        and scores[None] == scores[""]
    )
    assert (
        scores[corrupted_text]
        != classifier.probabilities([corrupted_text[:-1000].encode()])[0]
    )
    assert (
        get_physical_plan(scores_df.where("score > 0.5")).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_bytes": 39}])
def test_training_sample_respects_limits_without_truncating_text(spark, bound):
    docs_df = make_docs_df(
        spark, [(doc_id, f"document{doc_id}") for doc_id in range(10, 90)]
    )
    classifier = quality.fit(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), **bound
    )
    assert [len(text) for text in classifier.good.split()] == [10] * 3


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1)], 0.6, 1), ([(1, 0)], 0, 0.4)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, low, high):
    docs_df = make_docs_df(spark, [(1, "some text")])
    assert (
        low
        <= quality.score(
            docs_df, quality.fit(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        )
        .first()
        .score
        <= high
    )
