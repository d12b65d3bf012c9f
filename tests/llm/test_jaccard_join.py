"""Test the Jaccard join, index search and connected components against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from jobdeck.llm import jaccard_join
from jobdeck.llm.arrays import lengths_to_offsets
from jobdeck.llm.components import connected_components
from jobdeck.llm.divide_skip import InvertedIndex, merge_skip
from jobdeck.llm.jaccard_join import near_duplicates
from jobdeck.llm.runtime import work_tables
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    make_docs_df,
    apply_random_edits,
    find_jaccard_groups,
    make_doc_rows,
    generate_text,
    find_connected_components,
)


def check(spark, rows, percent=80, shingle_size=5, **options):
    result_df = near_duplicates(
        make_docs_df(spark, rows), percent, shingle_size, **options
    )
    assert_rows(
        result_df.drop("kept"),
        [row[:3] for row in find_jaccard_groups(rows, percent, shingle_size)],
    )


def make_near_duplicate_rows():
    chain_words = generate_text("chain", 400).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        apply_random_edits(generate_text(group, 120), i % 4, f"{group} {i}")
        for group in range(3)
        for i in range(25)
    ]
    texts += [
        apply_random_edits(generate_text("no original", 90), 1 + i % 2, i)
        for i in range(25)
    ]
    texts += [
        f"{generate_text('boilerplate', 90)} {generate_text(f'own {i}', i)}"
        for i in range(5, 30)
    ]
    texts += [
        generate_text("at the threshold", 44),
        generate_text("at the threshold", 54),
        generate_text("below", 44),
        generate_text("below", 55),
    ]
    return make_doc_rows(
        [*texts, "a b c d", "A b  c\nd", "a b c", "la " * 9, "la " * 90, "la la"]
    )


def test_finds_known_near_duplicate_groups(spark):
    long_text = generate_text("long", 30_000)
    check(
        spark,
        [
            *make_near_duplicate_rows(),
            (10**12, long_text),
            (10**12 + 1, apply_random_edits(long_text, 300, 0)),
        ],
    )


def test_finds_groups_across_shards(spark, crowded):
    check(spark, make_near_duplicate_rows(), shard_shingles=400)


def test_finds_groups_across_shard_pages(spark, monkeypatch):
    max_route_lengths = []
    original_join = jaccard_join.spread_join

    def join_spy(df, lookup_df, *args, **kwargs):
        if "stops" in lookup_df.columns:
            max_route_lengths.append(
                lookup_df.selectExpr("max(size(stops))").first()[0]
            )
        return original_join(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "spread_join", join_spy)
    monkeypatch.setattr(jaccard_join, "_SHARDS_PER_PAGE", 2)
    check(spark, make_near_duplicate_rows(), shard_shingles=200)
    assert max_route_lengths == [2]


def test_replicates_leader_once_per_shard_in_its_group(spark):
    sizes = [1, 1024, 1025, 5000]
    leaders_df = make_df(
        spark,
        "family BIGINT, blocks BIGINT, shard_count INT",
        [(size, size, 6000) for size in sizes],
    )
    replicas = (
        jaccard_join._replicate_leaders(leaders_df).select("family", "shard").collect()
    )
    assert len(set(replicas)) == len(replicas) and Counter(
        row.family for row in replicas
    ) == dict(zip(sizes, sizes))


def test_counts_links_when_enabled(spark, crowded):
    result_df = near_duplicates(
        make_docs_df(spark, make_near_duplicate_rows()),
        shard_shingles=1000,
        count_links=True,
    )
    assert_rows(result_df.drop("kept"), find_jaccard_groups(make_near_duplicate_rows()))


@pytest.mark.parametrize("percent", [30, 60, 100])
def test_small_overlapping_sets_match_brute_force(spark, percent):
    rows = make_doc_rows(
        [generate_text(i, 1 + i % 9, 500 if percent < 50 else 14) for i in range(150)]
    )
    check(spark, rows, percent, 1, shard_shingles=40)


def test_query_count_is_linear_in_group_size(spark, monkeypatch):
    query_counts = []
    original_search = jaccard_join.search_shards

    def search_spy(index_df, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_search(index_df, queries_df, *args)

    monkeypatch.setattr(jaccard_join, "search_shards", search_spy)
    rows = [
        (
            doc_id,
            apply_random_edits(generate_text("hot", 150), 2 * (doc_id != 700), doc_id),
        )
        for doc_id in range(1500)
    ]
    result_df = near_duplicates(make_docs_df(spark, rows), shard_shingles=3000)
    assert_rows(result_df.select("component_id").distinct(), [(0,)])
    assert sum(query_counts) < 2 * len(rows)


@pytest.mark.parametrize("seed", range(20))
def test_merge_skip_matches_brute_force_counts(seed):
    rng = random.Random(seed)
    posting_lists = [
        sorted(rng.sample(range(60), rng.randrange(1, 40))) for _ in range(8)
    ]
    weights = rng.choices([1, 1, 3], k=8)
    candidates = sorted(rng.sample(range(60), 45))
    threshold = rng.randrange(1, 9)
    totals = Counter(
        value
        for values, weight in zip(posting_lists, weights)
        for value in values * weight
    )
    expected = [
        (value, totals[value]) for value in candidates if totals[value] >= threshold
    ]
    assert list(merge_skip(posting_lists, weights, threshold, candidates)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_inverted_index_finds_sets_meeting_overlap_threshold(seed):
    rng = random.Random(seed)
    query, *sets = [{int(rng.paretovariate(0.5)) for _ in range(40)} for _ in range(80)]
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(list(map(len, sets))),
    )
    min_overlaps = np.array(rng.choices(range(6, 11), k=len(sets)))
    expected = [
        set_id
        for set_id, tokens in enumerate(sets)
        if len(tokens & query) >= min_overlaps[set_id]
    ]
    assert (
        list(index.search(np.array(list(query)), min_overlaps, list(range(len(sets)))))
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        (500, leaf) for leaf in range(400, 600)
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with work_tables(spark, "test") as store:
        components_df = connected_components(
            make_df(spark, "one BIGINT, other BIGINT", edges), store
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )
