"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Prune documents that have too many unshared shingles to match anything, and deduplicate identical shingle sets.
2. Partition the remaining sets into bounded-size inverted indexes, co-locating each family of likely near duplicates.
3. Compare each set with its family's most representative set, the leader. This connects most of a large cluster.
4. Route each set to the shards where a set it is not yet connected to shares one of its rarest shingles.

The cost of a near-duplicate cluster is therefore roughly linear in its size, and the connected components are exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm import arrays
from jobdeck.llm.components import with_components
from jobdeck.llm.divide_skip import InvertedIndex
from jobdeck.llm.runtime import (
    Batches,
    Store,
    write_scratch_table,
    map_batches,
    work_tables,
)
from jobdeck.llm.shards import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    Search,
    deal,
    search_shards,
)
from jobdeck.llm.texts import (
    DOCUMENT_KEY,
    Words,
    documents,
    join_to_documents,
    sequence_hashes,
)
from jobdeck.operators.skew import semi_join, spread_join

_SHINGLE_SETS_SCHEMA = "doc_id BIGINT, text_hash INT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>"

# Shingle sampling rate for pruning, as a multiple of the smallest fraction that could rule out a document.
_PRUNING_MARGIN = 1.5
# A near-duplicate cluster can span any number of shards, so shard lists are split into pages of at most this size.
_SHARDS_PER_PAGE = 1024


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    shard_shingles: int = 200_000,
    count_links: bool = False,
) -> DataFrame:
    """Link documents with a shingle Jaccard similarity of at least ``percent``, and label the connected components.

    A shingle set holds 64-bit hashes of the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing; a
    shorter text is a single shingle. ``shard_shingles`` sets the size of each index and does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). ``count_links`` adds ``n_links``, the number of other rows
    linked directly. Counting visits every pair without materialising it, so its runtime is quadratic in cluster size.

    The ``percent`` threshold is inclusive. Null, empty and blank texts have no links. Duplicate rows get the same
    result. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = documents(docs)
    build_sets = partial(_build_shingle_sets, shingle_words=shingle_words)
    with work_tables(docs.sparkSession, "jaccard-join") as store:
        build_sampled_sets = partial(
            build_sets, share=_PRUNING_MARGIN * (100 - percent) / 100
        )
        sampled_sets = store(
            _add_set_id(map_batches(texts, build_sampled_sets, _SHINGLE_SETS_SCHEMA))
        )
        candidates = store(_filter_candidate_docs(sampled_sets, percent))
        candidate_texts = join_to_documents(texts, candidates, "semi").dropDuplicates(
            DOCUMENT_KEY
        )
        sets = store(
            _keep_shared_shingles(
                store(
                    _add_set_id(
                        map_batches(candidate_texts, build_sets, _SHINGLE_SETS_SCHEMA)
                    )
                ),
                percent,
                store,
            )
        )
        sharded_sets = store(_assign_shards(sets, shard_shingles, store))
        if count_links:
            ungrouped_sets = _add_group_ranks(
                sharded_sets.join(candidates, DOCUMENT_KEY), F.lit(False)
            )
            link_summary = _search_routed(
                store(ungrouped_sets),
                partial(_count_all_links, percent=percent),
                percent,
                store,
            )
        else:
            link_summary = _find_spanning_links(sharded_sets, percent, store)

        components = with_components(
            candidates.selectExpr("digest", "doc_id AS node", "copies"),
            store(link_summary),
            store,
        )
        labeled_docs = spread_join(
            sampled_sets.drop("shingles"),
            store(components),
            ["digest"],
            "left",
            spread_by="doc_id",
        )
        component_id = F.nvl("root", "doc_id")
        columns = [
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        ]
        count_columns = [F.zeroifnull("links").alias("n_links")] if count_links else []
        return write_scratch_table(
            labeled_docs.select(*columns, *count_columns), "near-duplicates"
        )


def _build_shingle_sets(
    batches: Batches, shingle_words: int, share: float = 1.0
) -> Iterator[list]:
    """Yield each document's shingle count, set digest, and the shingles in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in arrays.slice_batches(batches):
        words = Words(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        shingles = sequence_hashes(hashes, shingle_words)
        shingles_by_doc = [
            (
                np.sort(shingles[start : end - shingle_words + 1])
                if end - start >= shingle_words
                else sequence_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            )
        ]
        values, offsets = np.concatenate(shingles_by_doc), arrays.lengths_to_offsets(
            [len(doc_shingles) for doc_shingles in shingles_by_doc]
        )
        values, offsets = arrays.select(
            values,
            offsets,
            arrays.mark_group_starts(values, arrays.offsets_to_row_indices(offsets)),
        )
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        sampled_shingles = arrays.to_list_array(
            *arrays.select(values.view(np.int64), offsets, values <= max_hash)
        )
        yield [
            *batch.select(DOCUMENT_KEY).columns,
            np.diff(offsets),
            digests,
            sampled_shingles,
        ]


def _add_set_id(sets: DataFrame) -> DataFrame:
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the similarity threshold."""
    return F.expr(f"(n_shingles * {percent} + 99) DIV 100")


def _filter_candidate_docs(sampled_sets: DataFrame, percent: int) -> DataFrame:
    """Return the first document of each distinct set, pruning sets with too many unshared shingles in their sample."""
    grouped_postings = sampled_sets.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared_counts = (
        grouped_postings.agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("holders")
        )
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    return (
        sampled_sets.filter("n_shingles > 0")
        .join(unshared_counts, "set_id", "left")
        .filter(F.col("n_shingles") - F.zeroifnull("own") >= _min_overlap(percent))
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("copies")
        )
        .select("digest", "first.*", "copies")
    )


def _keep_shared_shingles(
    full_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Reduce each set to its shared ``shingles``, rarest first, and drop sets below the minimum overlap.

    Each shingle maps to the smallest set id that contains it. A set's ``family`` is the mode of those ids, so near
    duplicates tend to share a family.
    """
    postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    return (
        spread_join(
            postings,
            store(shingle_stats.filter("holders > 1")),
            ["shingle"],
            "inner",
            "set_id",
        )
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
                "shingle"
            ].alias("shingles"),
            F.mode("first_holder", deterministic=True).alias("family"),
            F.sum("holders").alias("overlaps"),
        )
        .join(full_sets.select("set_id", *DOCUMENT_KEY, "n_shingles"), "set_id")
        .filter(F.size("shingles") >= _min_overlap(percent))
    )


def _assign_shards(sets: DataFrame, shard_shingles: int, store: Store) -> DataFrame:
    """Add each set's ``shard`` and its family's ``leader``, ``volume`` in shingles and shard-sized ``blocks`` count."""
    mean_shingle_freq = (F.col("overlaps") / F.col("n_shingles")).alias("typicality")
    leader = F.max(F.struct(mean_shingle_freq, "doc_id"))["doc_id"].alias("leader")
    family_stats = store(
        sets.groupBy("family").agg(leader, F.sum(F.size("shingles")).alias("volume"))
    )
    shard_count = (
        family_stats.agg(F.sum("volume")).first()[0] or 0
    ) // shard_shingles + 1
    return (
        spread_join(sets, family_stats, ["family"], "inner", spread_by="set_id")
        .withColumns(
            {
                "blocks": F.ceil(F.col("volume") / shard_shingles),
                "shard_count": F.lit(shard_count),
            }
        )
        .withColumn("shard", _shard_of(F.pmod(F.xxhash64("set_id"), F.col("blocks"))))
    )


def _shard_of(block: Column) -> Column:
    return F.pmod(F.hash("family") + block, F.col("shard_count"))


def _is_leader() -> Column:
    return F.col("doc_id") == F.col("leader")


def _replicate_leaders(leaders: DataFrame) -> DataFrame:
    """Replicate each leader to every shard of its family. Pages after the first are repartitioned across tasks."""
    page, n_blocks = F.col("page"), F.col("blocks")
    remaining_pages = (
        leaders.filter(n_blocks > _SHARDS_PER_PAGE)
        .withColumn(
            "page",
            F.explode(
                F.sequence(
                    F.lit(_SHARDS_PER_PAGE), n_blocks - 1, F.lit(_SHARDS_PER_PAGE)
                )
            ),
        )
        .transform(deal, "family", "page")
    )
    return (
        leaders.withColumn("page", F.lit(0))
        .union(remaining_pages)
        .withColumn(
            "block",
            F.explode(F.sequence(page, F.least(page + _SHARDS_PER_PAGE, n_blocks) - 1)),
        )
        .withColumn("shard", _shard_of(F.col("block")))
    )


def _find_spanning_links(
    sharded_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Find enough links between document ids to preserve the connected components of the full similarity graph."""
    find_links = partial(_find_shard_links, percent=percent)
    ungrouped_sets = _add_group_ranks(sharded_sets, _is_leader())
    leader_links = store(
        _search(
            _replicate_leaders(ungrouped_sets.filter(_is_leader())),
            ungrouped_sets.filter(~_is_leader()),
            find_links,
        )
    )

    leader_matches = leader_links.selectExpr(
        "node AS doc_id", "partner AS leader", "true AS follows"
    ).distinct()
    grouped_sets = _add_group_ranks(
        sharded_sets.join(leader_matches, ["doc_id", "leader"], "left"),
        _is_leader() | F.isnotnull("follows"),
    )
    return leader_links.union(
        _search_routed(store(grouped_sets), find_links, percent, store)
    )


def _add_group_ranks(sets: DataFrame, in_leader_group: Column) -> DataFrame:
    """Add the ``label`` and ``rank`` of the group that each set is known to belong to."""
    label = F.when(in_leader_group, F.col("leader")).otherwise(F.col("doc_id"))
    return sets.withColumns(
        {"label": label, "rank": F.when(in_leader_group, F.col("volume")).otherwise(0)}
    )


def _route_to_shards(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Use prefix filtering to find the shards that each set must query.

    Matching sets always share a shingle in their prefixes (their rarest shingles). Lower-ranked groups query
    higher-ranked ones, which avoids shuffling the members of a large group to other shards.
    """
    prefix = F.slice(
        "shingles", 1, (F.size("shingles") - _min_overlap(percent) + 1).cast("int")
    )
    group_key = F.struct("rank", "label")
    prefix_postings = sets.select(
        "set_id", "shard", "rank", "label", F.explode(prefix).alias("shingle")
    )
    group_bounds = prefix_postings.groupBy("shingle").agg(
        F.min(group_key).alias("lowest"), F.max(group_key).alias("top")
    )
    cross_group_postings = store(
        spread_join(
            prefix_postings,
            store(group_bounds.filter("lowest < top")),
            ["shingle"],
            "inner",
            "set_id",
        )
        .withColumns(
            {
                "seeks": group_key < F.col("top"),
                "is_sought": group_key > F.col("lowest"),
            }
        )
        .drop("lowest", "top")
    )
    routes = (
        cross_group_postings.filter("is_sought")
        .groupBy("shingle", "shard")
        .agg(F.max(group_key).alias("highest"))
        .groupBy("shingle", F.expr(f"shard DIV {_SHARDS_PER_PAGE}").alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct("shard", "highest"))).alias("stops"))
    )
    target_shards = F.filter("stops", lambda entry: entry["highest"] > group_key)[
        "shard"
    ]
    return (
        spread_join(
            cross_group_postings.filter("seeks").drop("shard"),
            store(routes),
            ["shingle"],
            "inner",
            "set_id",
        )
        .groupBy("set_id", "page")
        .agg(F.array_distinct(F.flatten(F.collect_set(target_shards))).alias("shards"))
        .select("set_id", F.explode("shards").alias("shard"))
    )


def _search_routed(
    sets: DataFrame, search_fn: Search, percent: int, store: Store
) -> DataFrame:
    routes = store(_route_to_shards(sets, percent, store))
    return _search(
        semi_join(sets, routes, "shard"),
        sets.drop("shard").join(routes, "set_id"),
        search_fn,
    )


def _search(index: DataFrame, queries: DataFrame, search_fn: Search) -> DataFrame:
    columns = [
        name
        for name in ("shard", "label", "rank", "n_shingles", "shingles", "copies")
        if name in index.columns
    ]
    return search_shards(
        index.select(columns), queries.select(columns), search_fn, LINK_SUMMARY_SCHEMA
    )


class _Shard:
    """One shard's shingle sets, sorted by descending rank, and their inverted index."""

    def __init__(self, sets: pa.RecordBatch, percent: int):
        self.sets = sets.sort_by([("rank", "descending"), ("label", "descending")])
        self.labels, self._ranks, self._sizes = arrays.columns_to_numpy(
            self.sets, "label", "rank", "n_shingles"
        )
        shingles, offsets = arrays.from_list_array(self.sets["shingles"])
        self.index = InvertedIndex(shingles.to_numpy(), offsets)
        self._shared = np.diff(offsets)
        self._percent = percent

    def prepare(self, queries: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each query's label, shingles, minimum overlap per set, and mask of higher-ranked candidate sets."""
        for label, rank, size, shingles in zip(
            *arrays.columns_to_numpy(queries, "label", "rank", "n_shingles", "shingles")
        ):
            # 100 * overlap >= percent * (size + sizes - overlap), solved for the overlap.
            min_overlaps = -(
                -self._percent * (size + self._sizes) // (100 + self._percent)
            )
            is_higher_ranked = (self._ranks > rank) | (
                (self._ranks == rank) & (self.labels > label)
            )
            yield label, shingles, min_overlaps, is_higher_ranked & (
                np.minimum(self._shared, len(shingles)) >= min_overlaps
            )


def _find_shard_links(
    sets: pa.RecordBatch, queries: Batches, percent: int
) -> Iterator[list]:
    """Yield links from each query's label to matching labels, skipping sets it is already connected to."""
    shard = _Shard(sets, percent)
    components = shard.labels.copy()
    for batch in queries:
        nodes, neighbors = [], []
        for label, shingles, min_overlaps, candidate_mask in shard.prepare(batch):
            query_component = next(iter(components[shard.labels == label]), label)
            candidates = np.flatnonzero(
                candidate_mask & (components != query_component)
            ).tolist()
            for match in shard.index.search(shingles, min_overlaps, candidates):
                if components[match] != query_component:
                    nodes.append(label)
                    neighbors.append(shard.labels[match])
                    components[components == components[match]] = query_component
                    candidates[:] = np.flatnonzero(
                        candidate_mask & (components != query_component)
                    ).tolist()
        yield [nodes, neighbors, pa.nulls(len(nodes))]


def _count_all_links(
    sets: pa.RecordBatch, queries: Batches, percent: int
) -> Iterator[list]:
    shard = _Shard(sets, percent)
    accumulator = LinkAccumulator(shard.labels, shard.sets["copies"].to_numpy())
    for batch in queries:
        for (label, shingles, min_overlaps, candidate_mask), copies in zip(
            shard.prepare(batch), batch["copies"].to_numpy()
        ):
            accumulator.add(
                label,
                copies,
                list(
                    shard.index.search(
                        shingles, min_overlaps, np.flatnonzero(candidate_mask).tolist()
                    )
                ),
            )
        yield accumulator.of_queries()
    yield accumulator.of_members()
