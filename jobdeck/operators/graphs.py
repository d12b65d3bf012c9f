"""Reachability in directed graphs of any depth, computed by iterative joins with a checkpoint per iteration.

Edges have the columns ``src`` and ``dst``. The ``scope`` columns identify independent graphs, such as one per flow.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobdeck.operators.skew import (
    fan_out_join,
    min_block_rows,
    optional_lookup,
    spread_join,
)
from jobdeck.sources.scratch import materialize

# An iteration doubles the path length unless the join would produce more than this many candidates per known pair.
_DOUBLING_BUDGET = 8


def shortest_paths(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the minimum ``hops`` for each reachable ``(src, dst)`` pair of distinct nodes."""
    paths, _ = _transitive_closure(edges.filter("src != dst"), scope, F.min)
    return paths.filter("src != dst")


def reachable_from(
    start_nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Like ``shortest_paths``, but only for the ``src`` nodes in ``start_nodes``.

    Runs a breadth-first search that advances several levels at once by joining to the paths of ``stride`` edges. The
    stride doubles while the number of those paths stays within budget, so a chain takes a logarithmic number of
    iterations of linear size.
    """
    stride_paths = materialize(
        edges.select(*scope, "src", "dst").distinct().withColumn("hops", F.lit(1))
    )
    visited = materialize(
        start_nodes.select(
            *scope, "src", F.col("src").alias("dst"), F.lit(0).alias("hops")
        ).distinct()
    )
    max_candidates = _DOUBLING_BUDGET * stride_paths.count()
    levels = 1
    stride = 1
    while not visited.filter(F.col("hops") == levels - 1).isEmpty():
        if (
            levels == 2 * stride
            and (
                candidates := _collect_path_stats(
                    stride_paths, scope, stride
                ).candidates
                or 0
            )
            <= max_candidates
        ):
            stride_paths = materialize(
                _extend_walks(stride_paths, stride_paths, scope, candidates).distinct()
            )
            stride = 2 * stride
        extended = _extend_walks(
            visited.filter(F.col("hops") >= levels - stride), stride_paths, scope
        )
        visited = materialize(
            visited.union(extended)
            .groupBy(*scope, "src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        levels += stride
    return visited.filter("hops > 0")


def dependency_depths(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute ``loops``, ``dangles`` and ``depth`` as in ``dependency_profile``, without the transitive closure.

    Only the endpoints of each node's walks are stored, and the walks double in length per iteration; a finished walk
    has a null endpoint. As long as any node that does not lead into a cycle is active, at least one node finishes per
    iteration. ``dangles`` is unspecified for nodes that lead into a cycle.
    """
    known_nodes = nodes.select(
        *scope, F.col("node").alias("dst"), F.lit(True).alias("known")
    )
    direct_deps = spread_join(
        materialize(edges.distinct()),
        known_nodes,
        [*scope, "dst"],
        "left",
        spread_by="src",
    )
    walks = materialize(
        direct_deps.selectExpr(
            *scope, "src", "dst", "1 AS hops", "known IS NULL AS dangles"
        )
    )
    prev_count = None
    while (
        active_count := walks.filter("dst IS NOT NULL")
        .select(*scope, "src")
        .distinct()
        .count()
    ) not in (0, prev_count):
        next_walks = walks.selectExpr(
            *scope,
            "src AS dst",
            "dst AS farther",
            "hops AS more",
            "dangles AS dangles_later",
        )
        joined = spread_join(
            walks.filter("dst IS NOT NULL"),
            next_walks,
            [*scope, "dst"],
            "left",
            spread_by="src",
        )
        extended = joined.selectExpr(
            *scope,
            "src",
            "farther",
            "hops + nvl(more, 0)",
            "greatest(dangles, dangles_later)",
        )
        walks = materialize(
            walks.filter("dst IS NULL")
            .union(extended)
            .groupBy(*scope, "src", "dst")
            .agg(F.max("hops").alias("hops"), F.max("dangles").alias("dangles"))
        )
        prev_count = active_count
    node_stats = walks.groupBy(*scope, F.col("src").alias("node")).agg(
        F.some(F.isnotnull("dst")).alias("loops"),
        F.some("dangles").alias("dangles"),
        F.max("hops").alias("depth"),
    )
    return (
        nodes.join(node_stats, [*scope, "node"], "left")
        .fillna(False, ["loops", "dangles"])
        .withColumn(
            "depth", F.when(~F.col("loops") & ~F.col("dangles"), F.zeroifnull("depth"))
        )
    )


def dependency_profile(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Summarize the transitive dependencies of each ``node`` in ``nodes``.

    Adds ``reach_count`` (number of other reachable nodes), ``loops`` (whether it leads into a cycle), ``dangles``
    (whether a dependency is missing from ``nodes``) and ``depth`` (its longest path, null if either flag is set).
    """
    paths, cycle_threshold = _transitive_closure(edges, scope, F.max)
    known_nodes = nodes.select(
        *scope, F.col("node").alias("dst"), F.lit(True).alias("known")
    )
    node_stats = (
        paths.join(known_nodes, [*scope, "dst"], "left")
        .groupBy(*scope, F.col("src").alias("node"))
        .agg(
            F.count_if(F.col("src") != F.col("dst")).alias("reach_count"),
            F.count_if(F.isnull("known")).alias("unknown_count"),
            F.max("hops").alias("longest"),
        )
    )
    return (
        nodes.join(node_stats, [*scope, "node"], "left")
        .fillna(0, ["reach_count", "unknown_count", "longest"])
        .withColumns(
            {
                "loops": F.col("longest") >= cycle_threshold,
                "dangles": F.col("unknown_count") > 0,
            }
        )
        .withColumn(
            "depth", F.when(~F.col("loops") & ~F.col("dangles"), F.col("longest"))
        )
        .drop("unknown_count", "longest")
    )


def follow_links(links: DataFrame) -> DataFrame:
    """Traverse the chain from every ``node`` with ``is_origin``, following ``link`` until it is null.

    Returns each visited ``node`` with its ``step``, counted from 1 at the end of the chain. Links must be acyclic,
    and no two origins may share a chain. Pointer jumping doubles the distance covered in each iteration, so a chain
    of n steps takes log2(n) iterations.
    """
    step = F.when(F.isnull("link"), 1).otherwise(2)
    state = links.select(
        "node", "link", F.col("is_origin").alias("visited"), step.alias("step")
    )
    while not (active := state.filter("visited AND link IS NOT NULL")).isEmpty():
        reached = active.select(
            F.col("link").alias("node"), F.lit(True).alias("arrived")
        )
        next_links = state.selectExpr(
            "node AS link", "link AS farther", "step - 1 AS skipped"
        )
        state = materialize(
            optional_lookup(
                state.join(reached, "node", "left"),
                next_links,
                "link",
                spread_by="node",
            ).select(
                "node",
                F.col("farther").alias("link"),
                (F.col("visited") | F.isnotnull("arrived")).alias("visited"),
                (F.col("step") + F.zeroifnull("skipped")).alias("step"),
            )
        )
    return state.filter("visited").select("node", "step")


def _transitive_closure(
    edges: DataFrame, scope: Sequence[str], keep: Callable[[str], Column]
) -> tuple[DataFrame, int]:
    """Return all reachable pairs with their min or max hops, and a hop count that only walks through a cycle reach.

    After each iteration ``paths`` covers the walks of up to ``max_hops`` edges. Walks of exactly that length are then
    extended by all known paths, which doubles ``max_hops``, or by single edges if the graph is dense.
    """
    edges = materialize(
        edges.select(*scope, "src", "dst").distinct().withColumn("hops", F.lit(1))
    )
    paths, max_hops, prev_counts = edges, 1, None
    while (stats := _collect_path_stats(paths, scope, max_hops)).candidates:
        # While any acyclic path is still growing, some node finishes per iteration, so stable counts imply a cycle.
        if (stats.pairs, stats.growing) == prev_counts:
            return paths, max_hops
        prev_counts = (stats.pairs, stats.growing)
        steps, stride = (
            (paths, max_hops)
            if stats.candidates <= _DOUBLING_BUDGET * stats.pairs
            else (edges, 1)
        )
        extended = _extend_walks(
            paths.filter(F.col("hops") == max_hops), steps, scope, stats.candidates
        )
        paths = materialize(
            paths.union(extended)
            .groupBy(*scope, "src", "dst")
            .agg(keep("hops").alias("hops"))
        )
        max_hops += stride
    return paths, max_hops + 1


def _extend_walks(
    walks: DataFrame,
    steps: DataFrame,
    scope: Sequence[str],
    estimated_rows: float = math.inf,
) -> DataFrame:
    """Extend each walk by every step from its endpoint, with a skew join unless the result is known to be small."""
    incoming = walks.withColumnRenamed("dst", "via")
    outgoing = steps.withColumnsRenamed({"src": "via", "hops": "more"})
    join_keys = [*scope, "via"]
    is_small = estimated_rows <= min_block_rows(walks.sparkSession)
    joined = (
        incoming.join(outgoing, join_keys)
        if is_small
        else fan_out_join(incoming, outgoing, join_keys)
    )
    return joined.select(*scope, "src", "dst", F.expr("hops + more AS hops"))


def _collect_path_stats(paths: DataFrame, scope: Sequence[str], max_hops: int) -> Row:
    """Count the known pairs, the nodes with a walk of ``max_hops`` edges, and the rows that doubling would produce."""
    at_max_hops = (F.col("hops") == max_hops).cast("int")
    zero, one = F.lit(0), F.lit(1)
    endpoints = F.stack(
        F.lit(2), "src", one, at_max_hops, zero, "dst", zero, zero, at_max_hops
    )
    return (
        paths.select(
            *scope, endpoints.alias("node", "exits", "full_exits", "full_entries")
        )
        .groupBy(*scope, "node")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("exits", "full_exits", "full_entries")
            ]
        )
        .agg(
            F.sum("exits").alias("pairs"),
            F.count_if(F.col("full_exits") > 0).alias("growing"),
            F.sum(F.col("full_entries").cast("double") * F.col("exits")).alias(
                "candidates"
            ),
        )
        .first()
    )
