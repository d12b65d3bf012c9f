"""Test the language model's token counts, gradients and improvement on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobdeck.llm import queries
from jobdeck.llm.gru import END, Gru
from jobdeck.llm.lm_scoring import score_documents
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_docs_df,
    drop_null_ids,
    lower,
    make_doc_rows,
    generate_text,
    words,
)


@pytest.fixture
def model():
    num_params = len(Gru(classes=3, hidden=4).flat)
    return Gru(
        classes=3, hidden=4, flat=np.random.default_rng(0).normal(size=num_params)
    )


def log_probability(model, token_ids, window=100):
    return model.log_probabilities(
        np.array(token_ids), np.array([0, len(token_ids)]), window
    )[0]


@pytest.mark.parametrize("broadcast_words", [0, 30, 10**6])
def test_counts_are_exact_whether_broadcast_or_joined(spark, crowded, broadcast_words):
    rows = make_doc_rows(
        [generate_text(i, 5 * i, 20 * i + 1) for i in range(30)]
        + [generate_text("long", 12_000)]
    )
    tokenized = [
        (doc_id, [*words(lower(text)), None]) for doc_id, text in drop_null_ids(rows)
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized if doc_id % 3 for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_unigram_score(tokens):
        return sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )

    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            compute_unigram_score(tokens),
        )
        for doc_id, tokens in tokenized
    ]
    is_training = F.col("doc_id") % 3 != 0
    scores_df = score_documents(
        make_docs_df(spark, rows),
        is_training,
        phases=2,
        broadcast_words=broadcast_words,
    )
    assert_rows(scores_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores_df = score_documents(
        make_docs_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert_rows(scores_df.drop("score"), [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, samples):
    held_out = (
        queries.model_scores(spark, samples["sf0.01"]).where("held_out").toPandas()
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_model_learns_word_order(spark):
    cycle = [f"w{i}" for i in range(20)] * 20
    rows = [(doc_id, " ".join(cycle[doc_id % 20 :])) for doc_id in range(2, 150)]
    rows += [
        (0, " ".join(cycle)),
        (1, " ".join(random.Random(0).sample(cycle, len(cycle)))),
    ]
    ordered, shuffled = (
        score_documents(make_docs_df(spark, rows), F.col("doc_id") > 1)
        .orderBy("doc_id")
        .take(2)
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_gradient_matches_finite_differences(model):
    token_ids = np.array([3, 8, 1, END, 5, 5, 2, 7, END])
    gradient, _ = model.gradient(
        np.roll(token_ids, 1)[:, None], token_ids[:, None], np.zeros((4, 1))
    )

    def compute_loss(params):
        return -log_probability(Gru(3, 4, params), token_ids) / len(token_ids)

    steps = 1e-6 * np.eye(len(model.flat))
    numerical_gradient = [
        (compute_loss(model.flat + step) - compute_loss(model.flat - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_next_token_probabilities_sum_to_one(model):
    def prefix_probability(*token_ids):
        return math.exp(
            model.log_probabilities(
                np.array([*token_ids, END]), np.array([0, len(token_ids)]), 100
            )[0]
        )

    assert sum(
        prefix_probability(4, 2, token_id) for token_id in range(9)
    ) == pytest.approx(prefix_probability(4, 2))


def test_score_is_independent_of_window_size_and_batching(model):
    rng = random.Random(1)
    sequences = [
        [*rng.choices(range(1, 9), k=rng.randrange(60)), END] for _ in range(300)
    ]
    batched_scores = model.log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), window=7
    )
    assert batched_scores == pytest.approx(
        [log_probability(model, sequence) for sequence in sequences]
    )
