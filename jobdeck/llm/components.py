"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.runtime import Store
from jobdeck.operators.skew import spread_join


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest id in its component.

    Root nodes have no output row. The number of iterations is logarithmic in the longest path, no task holds a node's
    full adjacency list, and each step is materialized, so losing an executor recomputes at most one step.
    """
    edges = store(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        min_neighbours = store(
            symmetric_edges.groupBy("root").agg(
                F.min(F.least("node", "root")).alias("lowest")
            )
        )
        edges = store(
            _canonicalize_edges(
                spread_join(edges, min_neighbours, ["root"], "inner", "node").select(
                    "node", "lowest"
                )
            )
        )

        min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        rewired_edges = spread_join(
            edges, min_neighbours, ["node"], "inner", "root"
        ).select("root", "lowest")
        edges = store(_canonicalize_edges(rewired_edges.union(min_neighbours)))
    return edges


def with_components(nodes: DataFrame, matches: DataFrame, store: Store) -> DataFrame:
    """Add each ``node``'s component ``root`` and degree (``links``), including edges to its own ``copies``."""
    roots = connected_components(matches.select("node", "partner"), store)
    return (
        nodes.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .withColumns(
            {
                "links": F.zeroifnull("links") + F.col("copies") - 1,
                "root": F.nvl("root", "node"),
            }
        )
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger id to the smaller, drop self-loops and deduplicate."""
    endpoints = edges.columns
    return (
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        .filter("node != root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or points to exactly one root."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("node", "points")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0
