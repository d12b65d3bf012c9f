"""Test product quantization search against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from jobdeck.llm import embedding_dedup
from jobdeck.llm.crowds import Crowds
from jobdeck.llm.embedding_dedup import similar_vectors
from jobdeck.llm.quantizer import Quantizer
from tests.helpers import assert_rows
from tests.llm.corpus import find_connected_components, make_df_with_conflicting_columns


def make_vectors_df(spark, rows, element_type=pa.float32()):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    return make_df_with_conflicting_columns(
        spark,
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        },
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    normalized = unit(vectors.astype(np.float64))
    adjacency = normalized @ normalized.T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.fixture
def visits(monkeypatch):
    """Count the query rows sent to shards as quantized ``codes`` and as full ``vectors``."""
    counts = {}
    original_search = embedding_dedup.search_shards

    def search_spy(index_df, queries_df, *args):
        counts["vectors" if "embedding" in queries_df.columns else "codes"] = (
            queries_df.count()
        )
        return original_search(index_df, queries_df, *args)

    monkeypatch.setattr(embedding_dedup, "search_shards", search_spy)
    return counts


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(3000, 64)))
    neighbors = [
        rotate_vectors(originals[:2000], 0.9001, rng),
        rotate_vectors(originals[2000:], 0.8999, rng),
    ]
    vectors = np.concatenate([originals, *neighbors]).astype(np.float32)
    actual = dict(
        similar_vectors(make_vectors_df(spark, list(enumerate(vectors))))
        .select("vec_id", "n_links")
        .collect()
    )
    expected = {vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(vectors)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.95 * sum(expected.values()) > 0


def test_sufficient_probes_find_all_links_in_skewed_inverted_lists(spark, crowded):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(300, 6))
    cluster = rotate_vectors(np.repeat(unit(background[:1]), 150, axis=0), 0.95, rng)
    vectors = rng.permutation(
        np.concatenate([background, cluster, np.repeat(background[:3], 20, axis=0)])
    )
    vectors = vectors.astype(np.float32)
    vectors_df = make_vectors_df(spark, list(enumerate(vectors)))
    assert_rows(
        similar_vectors(vectors_df, subspace_dims=4, sample_size=100, shard_vectors=16),
        brute_force_dedup(vectors),
    )


def test_sends_full_vectors_only_to_shards_with_candidates(spark, visits):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(2000, 64)))
    vectors = np.concatenate(
        [originals, rotate_vectors(originals[:100], 0.98, rng)]
    ).astype(np.float32)
    assert_rows(
        similar_vectors(make_vectors_df(spark, list(enumerate(vectors)))),
        brute_force_dedup(vectors),
    )
    assert 100 <= visits["vectors"] < 150 < len(vectors) < visits["codes"]


def test_counts_links_in_dense_cluster_without_pairwise_search(spark, visits):
    rng = np.random.default_rng(3)
    background = unit(rng.normal(size=(1200, 64)))
    cluster = rotate_vectors(np.repeat(background[:1], 600, axis=0), 0.99, rng)
    vectors = rng.permutation(
        np.concatenate([background, cluster, cluster[:10]])
    ).astype(np.float32)
    assert_rows(
        similar_vectors(
            make_vectors_df(spark, list(enumerate(vectors))), shard_vectors=50
        ),
        brute_force_dedup(vectors),
    )
    assert visits["vectors"] < 60


def test_links_between_clusters_and_to_border_points_are_exact(spark):
    rng = np.random.default_rng(4)
    first_center = unit(rng.normal(size=(1, 8)))
    centers = np.concatenate([first_center, rotate_vectors(first_center, 0.8, rng)])
    clusters = rotate_vectors(np.repeat(centers, 200, axis=0), 0.99, rng)
    border_points = [
        rotate_vectors(np.repeat(centers, 15, axis=0), cosine, rng)
        for cosine in (0.976, 0.973, 0.9, 0.83)
    ]
    vectors = rng.permutation(
        np.concatenate([clusters, *border_points, unit(rng.normal(size=(200, 8)))])
    )
    assert len(Crowds.find(vectors, math.acos(0.9), min_size=110).centres) >= 2
    vectors_df = make_vectors_df(spark, list(enumerate(vectors)), pa.float64())
    assert_rows(
        similar_vectors(vectors_df, shard_vectors=64), brute_force_dedup(vectors)
    )


@pytest.mark.parametrize("dimension", [2, 8, 64])
def test_quantized_filter_has_no_false_negatives_at_threshold(dimension):
    rng = np.random.default_rng(dimension)
    vectors = unit(rng.normal(size=(1500, dimension)))
    quantizer = Quantizer.fit(vectors[:20].astype(np.float32), lists=3, subspace_dims=2)
    list_ids, codes = quantizer.encode(vectors.astype(np.float32))
    bounds = quantizer.reach(vectors, list_ids, codes, math.acos(0.9)) + 1e-5
    assert (
        quantizer.within_reach(
            list_ids,
            codes,
            bounds,
            rotate_vectors(vectors, 0.9, rng).astype(np.float32),
        )
        .diagonal()
        .all()
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    result_df = similar_vectors(
        make_vectors_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
            pa.float64(),
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    assert_rows(
        result_df,
        [
            *singletons,
            (20, 1, 20, True),
            (21, 1, 20, False),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
    )
