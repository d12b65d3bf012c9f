"""Test the generic operators against brute-force results, using groups large enough to be split into blocks."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from jobdeck.operators import graphs
from jobdeck.operators.graphs import (
    dependency_depths,
    dependency_profile,
    follow_links,
    reachable_from,
    shortest_paths,
)
from jobdeck.operators.intervals import find_covering_intervals, overlaps
from jobdeck.operators.ordered import (
    max_agg,
    min_agg,
    running,
    find_consecutive_ranges,
    count_agg,
    total,
    add_trailing_values,
    as_of_join,
)
from jobdeck.operators.skew import (
    BLOCK,
    Probe,
    fan_out_join,
    optional_lookup,
    semi_join,
    spread_join,
)
from jobdeck.session import scoped_settings
from tests.brute_force import compute_shortest_distances
from tests.helpers import assert_rows, at, make_df, get_physical_plan

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def readings(rng):
    """Return (key, position, value) rows sorted by position, with two hot keys, one of which is null."""
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            position,
            rng.randrange(-9, 9),
        )
        for position in range(600)
    ]


def make_readings_df(spark, rows):
    return make_df(spark, "key STRING, position BIGINT, value BIGINT", rows)


def get_max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def test_running_aggregates_match_brute_force(spark, tiny_blocks, readings):
    rare_position = F.when(F.col("value") == 8, F.col("position"))
    result = running(
        make_readings_df(spark, readings),
        ["key"],
        ["position"],
        before={
            "count": count_agg(),
            "sum": total("value"),
            "last_rare": max_agg(rare_position),
        },
        after={"next_rare": min_agg(rare_position)},
    )
    expected = []
    for key, position, value in readings:
        preceding = [row for row in readings[:position] if row[0] == key]
        last_rare = max((row[1] for row in preceding if row[2] == 8), default=None)
        next_rare = min(
            (
                row[1]
                for row in readings[position + 1 :]
                if row[0] == key and row[2] == 8
            ),
            default=None,
        )
        expected.append(
            (
                key,
                position,
                value,
                len(preceding),
                sum(row[2] for row in preceding),
                last_rare,
                next_rare,
            )
        )
    assert_rows(result, expected)


def test_blocks_are_balanced_with_skewed_positions(spark):
    position = F.when(F.col("id") < 150_000, F.col("id")).otherwise(
        F.col("id") * 10**12
    )
    df = spark.range(300_000).select(
        F.when(F.expr("id % 3 > 0"), 0).otherwise(F.col("id")).alias("key"),
        position.alias("at"),
    )
    block_sizes = (
        Probe.of(df).cuts(["key"], ["at"]).assign(df).groupBy("key", BLOCK).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 60_000
    assert Probe.of(df.filter("key > 0")).cuts(["key"], ["at"]) is None


def test_trailing_values_span_block_boundaries(spark, tiny_blocks, readings):
    expected = [
        (*row, [other[2] for other in readings[: row[1]] if other[0] == row[0]][-4:])
        for row in readings
    ]
    assert_rows(
        add_trailing_values(
            make_readings_df(spark, readings), ["key"], ["position"], "value", 4
        ),
        expected,
    )


def test_consecutive_ranges_are_merged_across_blocks(spark, tiny_blocks, rng):
    keys = [
        key
        for _ in range(60)
        for key in [rng.choice(["a", "b", None])] * rng.choice([1, 2, 3, 63, 64, 200])
    ]
    rows = [(key, position, position) for position, key in enumerate(keys)]
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    result = find_consecutive_ranges(
        make_readings_df(spark, rows + rows[:99]), ["key"], "position"
    )
    assert_rows(result, [(group[0][0], group[0][1], len(group)) for group in groups])


def test_as_of_join_includes_exact_timestamp_matches(spark, tiny_blocks):
    versions = make_df(
        spark,
        "key STRING, since BIGINT, version BIGINT",
        [("a", 5, 2), ("a", 5, 3), ("a", 9, 1), ("b", 0, 4)],
    )
    df = make_df(
        spark,
        "key STRING, time BIGINT",
        [("a", 4), ("a", 5), ("a", 8), ("a", 9), (None, 9), ("c", 9)],
    )
    assert_rows(
        as_of_join(df, versions, ["key"], "time", "since", "version"),
        [("a", 5, 3), ("a", 8, 3), ("a", 9, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_matches_plain_join_and_reduces_skew(
    spark, tiny_blocks, readings, how
):
    df = make_readings_df(spark, readings)
    lookup = make_df(
        spark, "key STRING, note INT", [("hot", 1), ("k1", 2), ("k1", 3), (None, 4)]
    )
    with scoped_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined = spread_join(df, lookup, ["key"], how, spread_by="position")
        assert_rows(joined, df.join(lookup, "key", how).collect())
        assert get_max_partition_fraction(joined) < 0.75 * get_max_partition_fraction(
            df.join(lookup, "key", how)
        )


@pytest.mark.parametrize(("note_length", "broadcast"), [(10, True), (5000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, tiny_blocks, readings, note_length, broadcast
):
    df = make_readings_df(spark, readings).withColumn(
        "key", F.col("position").cast("string")
    )
    lookup = df.filter("position = 1").select(F.repeat("key", note_length).alias("key"))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        for joined in (
            spread_join(df, lookup, ["key"], "left", spread_by="position"),
            semi_join(df, lookup, "key"),
        ):
            assert ("SortMergeJoin" in get_physical_plan(joined)) != broadcast


def test_early_deduplication_requires_a_hot_key(spark, tiny_blocks, readings):
    for rows, expected_count in [
        (readings * 2, 1200),
        (readings + readings[:1] * 300, 600),
    ]:
        assert (
            Probe.of(make_readings_df(spark, rows))
            .without_hot_copies(["position"])
            .count()
            == expected_count
        )


@pytest.mark.parametrize(("hot", "note"), [(None, None), ("hot", 3)])
def test_optional_lookup_distributes_hot_key_across_partitions(
    spark, tiny_blocks, hot, note
):
    df = make_readings_df(
        spark, [(hot, position, 0) for position in range(400)] + [("a", 400, 0)]
    )
    lookup = make_df(spark, "key STRING, note INT", [("a", 1), (None, 2), ("hot", 3)])
    with scoped_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined = optional_lookup(df, lookup, "key", spread_by="position")
        assert Counter(row.note for row in joined.collect()) == {note: 400, 1: 1}
        assert get_max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(("arrivals", "departures"), [(300, 2), (2, 300), (80, 80)])
def test_fan_out_join_distributes_hot_key_across_partitions(
    spark, tiny_blocks, arrivals, departures
):
    left = make_df(
        spark,
        "key STRING, one INT",
        [("hub", i) for i in range(arrivals)] + [("a", 1), (None, 1)],
    )
    right = make_df(
        spark,
        "key STRING, other INT",
        [("hub", i) for i in range(departures)] + [("a", 2)] * 2,
    )
    with scoped_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined = fan_out_join(left, right, ["key"])
        assert_rows(joined, left.join(right, "key").collect())
        assert get_max_partition_fraction(joined) < 0.33


def test_overlaps_do_not_enumerate_pairs(spark):
    count = 100_000
    intervals = spark.range(count).select(
        "id",
        F.lit("job").alias("key"),
        F.lit(str(at())).cast("timestamp_ntz").alias("start"),
    )
    result = overlaps(
        intervals.withColumn("end", F.expr("start + INTERVAL 2 SECONDS")),
        ["key"],
        "id",
        "start",
        "end",
    )
    assert_rows(
        result.groupBy("overlap_count", "overlap_seconds").count(),
        [(count - 1, 2 * (count - 1), count)],
    )


def test_covering_intervals_match_brute_force_with_skewed_keys(spark, tiny_blocks, rng):
    def pick_random_key():
        return rng.choice(["crowded"] * 8 + ["quiet", None])

    starts = [rng.randrange(300) for _ in range(250)]
    lengths = [rng.choice([-1, 0, 0, 1, 2, 5, 9, 150]) for _ in starts]
    intervals = [
        (pick_random_key(), n, start, start + length if n % 97 else None)
        for n, (start, length) in enumerate(zip(starts, lengths))
    ]
    points = [(pick_random_key(), i, rng.randrange(-5, 500)) for i in range(700)]
    expected = []
    for point_key, point_id, time in points:
        covering_intervals = [
            (start, n)
            for key, n, start, end in intervals
            if key
            and key == point_key
            and start <= time
            and (end is None or time <= end)
        ]
        if covering_intervals:
            expected.append(
                (point_id, len(covering_intervals), max(covering_intervals)[1])
            )
    result = find_covering_intervals(
        make_df(spark, "key STRING, point_id INT, at INT", points),
        make_df(spark, "key STRING, interval_id INT, start INT, end INT", intervals),
        ["key"],
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("shape", ["chain", "ring", "dense"])
def test_shortest_paths(spark, rng, shape):
    edges = {
        "chain": [(node, node + 1) for node in range(70)] + [(3, 3), (0, 1), (0, 5)],
        "ring": [(node, (node + 1) % 21) for node in range(21)],
        "dense": [(rng.randrange(150), rng.randrange(150)) for _ in range(600)],
    }[shape]
    expected = [
        (*pair, hops) for pair, hops in compute_shortest_distances(edges).items()
    ]
    assert_rows(shortest_paths(make_df(spark, "src INT, dst INT", edges)), expected)
    reachable = reachable_from(
        make_df(spark, "src INT", [(0,), (9,), (9,)]),
        make_df(spark, "src INT, dst INT", edges),
        [],
    )
    assert_rows(reachable, [path for path in expected if path[0] in (0, 9)])


def test_long_chain_traversal_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    num_edges = 3000
    row_counts = []
    materialize = graphs.materialize

    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    chain = make_df(
        spark, "src INT, dst INT", [(node + 1, node) for node in range(num_edges)]
    )
    reachable = reachable_from(make_df(spark, "src INT", [(num_edges,)]), chain, [])
    assert_rows(
        reachable, [(num_edges, node, num_edges - node) for node in range(num_edges)]
    )
    depths = dependency_depths(
        make_df(spark, "node INT", zip(range(num_edges + 1))), chain, []
    )
    assert_rows(depths, [(node, False, False, node) for node in range(num_edges + 1)])
    assert (
        max(row_counts) <= num_edges + 1
        and len(row_counts) < 4 * num_edges.bit_length()
    )


def test_cycle_detection_distinguishes_long_chain_from_cycle(spark):
    edges = [(node + 1, node) for node in range(40)] + [
        (40, 0),
        (50, 51),
        (51, 52),
        (52, 50),
        (53, 50),
        (54, 99),
        (55, 54),
    ]
    nodes = make_df(spark, "node INT", zip([*range(41), *range(50, 56)]))
    expected = [(node, node, False, False, node) for node in range(41)]
    expected += [(node, 2 + (node == 53), True, False, None) for node in range(50, 54)]
    expected += [(54, 1, False, True, None), (55, 2, False, True, None)]
    assert_rows(
        dependency_profile(nodes, make_df(spark, "src INT, dst INT", edges), []),
        expected,
    )
    depths = dependency_depths(nodes, make_df(spark, "src INT, dst INT", edges), [])
    assert_rows(depths, [(row[0], *row[2:]) for row in expected])


def test_follow_links_handles_long_chains(spark):
    links = [(node, node - 1 if node else None, node == 299) for node in range(310)]
    links += [(400, 7, False), (500, None, True)]
    result = follow_links(
        make_df(spark, "node BIGINT, link BIGINT, is_origin BOOLEAN", links)
    )
    assert_rows(result, [(node, node + 1) for node in range(300)] + [(500, 1)])
