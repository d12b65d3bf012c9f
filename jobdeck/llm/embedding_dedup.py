"""Cluster near-duplicate embeddings by cosine similarity, using an inverted file with product quantisation (IVF-PQ).

A vector probes many inverted lists but has matches in few, so only its PQ code (one byte per subspace) is shuffled to
all of them. The full vector is shuffled only to lists where the code yields candidates, for exact reranking.
Each dense cluster of near duplicates gets its own list: other vectors probe it, but its members skip pairwise search.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm import arrays
from jobdeck.llm.components import with_components
from jobdeck.llm.crowds import NO_CLUSTER, Crowds
from jobdeck.llm.quantizer import Quantizer
from jobdeck.llm.runtime import (
    Batches,
    Store,
    bounded_sample,
    write_scratch_table,
    map_batches,
    work_tables,
)
from jobdeck.llm.shards import LINK_SUMMARY_SCHEMA, LinkAccumulator, search_shards
from jobdeck.operators.skew import spread_join

_ENCODED_SCHEMA = """
    vec_id BIGINT, copies BIGINT, embedding {}, list INT, centre INT, codes BINARY, reach FLOAT, probes ARRAY<INT>"""
_SHORTLIST_SCHEMA = "shard BIGINT, vec_id BIGINT, is_member BOOLEAN"

_SAMPLES_PER_LIST = 16
# Near duplicates form a dense cluster if they would fill this many average-sized lists.
_LISTS_PER_DENSE_CLUSTER = 2
_VECTOR_BATCH_SIZE = 256
_CODE_BATCH_SIZE = 2048
# Allows for rounding error in the single-precision lookup tables.
_TOLERANCE = 1e-3


def similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    probe_deviations: float = 3.0,
    subspace_dims: int = 8,
    sample_size: int = 65_536,
    shard_vectors: int = 8192,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``min_cosine``.

    Identical vectors are deduplicated before indexing. The quantiser is fitted on at most ``sample_size`` vectors, but
    every distinct vector is indexed and queried. Each pair is searched in one direction only: the query probes the
    lists that could hold a match, up to ``probe_deviations`` standard deviations of a random direction. The search is
    exact once that value reaches the square root of the dimension. There are no false negatives within a probed list,
    because each code's threshold is widened by its quantisation error before exact reranking. Lists larger than
    ``shard_vectors`` are split into shards, which emit link counts and a few spanning links instead of all pairs. The
    cost of a large near-duplicate cluster is roughly linear in its size if its members lie within half the threshold
    angle of their mean; looser clusters need pairwise comparisons to count links.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different lengths never link to each other. Duplicate rows link to each
    other. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    keyed_df = _add_dedup_key(vectors)
    with work_tables(vectors.sparkSession, "embedding-dedup") as store:
        distinct_df = store(
            keyed_df.filter(F.size("key") == 2)
            .groupBy("key")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        count, dimension = distinct_df.agg(
            F.count("*"), F.nvl(F.max(F.size("embedding")), F.lit(1))
        ).first()
        quantizer, dense_clusters = _fit_index(
            distinct_df,
            count,
            dimension,
            sample_size,
            subspace_dims,
            math.acos(min_cosine),
        )
        margin = math.sqrt(2 - 2 * min_cosine) * min(
            probe_deviations / math.sqrt(dimension), 1
        )
        schema = _ENCODED_SCHEMA.format(
            keyed_df.schema["embedding"].dataType.simpleString()
        )
        encode = partial(
            _encode, quantizer=quantizer, crowds=dense_clusters, margin=margin
        )
        encoded_df = store(map_batches(distinct_df.drop("key"), encode, schema))
        cluster_links = _link_dense_clusters(encoded_df.filter("list != centre"), store)
        link_summary = store(
            _search(encoded_df, quantizer, min_cosine, shard_vectors, store).union(
                cluster_links
            )
        )
        components = with_components(
            distinct_df.withColumnRenamed("vec_id", "node"), link_summary, store
        )
        linked_df = store(components.filter("links > 0").select("key", "links", "root"))
        result = spread_join(
            keyed_df.drop("embedding"), linked_df, ["key"], "left", "vec_id"
        ).select(
            "vec_id",
            F.zeroifnull("links").alias("n_links"),
            F.nvl("root", "vec_id").alias("component_id"),
        )
        return write_scratch_table(result, "similar-vectors").withColumn(
            "kept", F.col("vec_id") == F.col("component_id")
        )


def _add_dedup_key(vectors: DataFrame) -> DataFrame:
    """Add a deduplication ``key``: two hashes for a valid vector, or the row id for an invalid one to avoid skew."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    df = vectors.filter(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"), "embedding"
    )
    return df.withColumn("key", F.when(is_valid, hashes).otherwise(F.array("vec_id")))


def _fit_index(
    distinct_df: DataFrame,
    count: int,
    dimension: int,
    sample_size: int,
    subspace_dims: int,
    max_angle: float,
) -> tuple[Broadcast, Crowds]:
    padded_dim = -(-dimension // subspace_dims) * subspace_dims
    sample = bounded_sample(
        distinct_df.select("vec_id", "embedding"), sample_size, "vec_id"
    ).toArrow()
    unit_vectors = (
        _normalize_vectors(sample["embedding"].combine_chunks(), padded_dim)
        if len(sample)
        else np.zeros((1, padded_dim))
    )
    n_lists = max(
        min(math.isqrt(count) // 2, len(unit_vectors) // _SAMPLES_PER_LIST), 1
    )
    dense_clusters = Crowds.find(
        unit_vectors, max_angle, _LISTS_PER_DENSE_CLUSTER * len(unit_vectors) // n_lists
    )
    # Replace each dense cluster with its centre, or it would attract many centroids to the same region.
    training_vectors = np.concatenate(
        [
            unit_vectors[dense_clusters.place(unit_vectors)[0] == NO_CLUSTER],
            dense_clusters.centres,
        ]
    ).astype(np.float32)
    return (
        distinct_df.sparkSession.sparkContext.broadcast(
            Quantizer.fit(training_vectors, n_lists, subspace_dims)
        ),
        dense_clusters,
    )


def _normalize_vectors(embeddings: pa.ListArray, padded_dim: int) -> np.ndarray:
    """Return L2-normalised double-precision vectors, zero-padded to ``padded_dim``."""
    values, offsets = arrays.from_list_array(embeddings)
    matrix = np.zeros((len(embeddings), padded_dim))
    matrix[np.arange(padded_dim) < np.diff(offsets)[:, None]] = values.to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_batches(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, size) for start in range(0, len(batch), size))


def _encode(
    batches: Batches, quantizer: Broadcast, crowds: Crowds, margin: float
) -> Iterator[list]:
    """Encode each vector against its nearest ``centre``, which is also its ``list`` unless it is in a dense cluster."""
    index: Quantizer = quantizer.value
    for batch in _split_batches(batches, _VECTOR_BATCH_SIZE):
        vectors_f64 = _normalize_vectors(batch["embedding"], index.centres.shape[1])
        vectors_f32 = vectors_f64.astype(np.float32)
        centroid_ids, codes = index.encode(vectors_f32)
        cluster_ids, probed_clusters = crowds.place(vectors_f64)
        list_ids = np.where(
            cluster_ids == NO_CLUSTER, centroid_ids, len(index.centres) + cluster_ids
        )
        probed_lists = index.lists_within(
            vectors_f32, centroid_ids, margin
        ) & _should_search(centroid_ids[:, None], np.arange(len(index.centres)))
        probe_mask = np.hstack(
            [probed_lists & (cluster_ids == NO_CLUSTER)[:, None], probed_clusters]
        )
        probes = arrays.to_list_array(
            np.nonzero(probe_mask)[1].astype(np.int32),
            arrays.lengths_to_offsets(probe_mask.sum(axis=1)),
        )
        packed_codes = arrays.to_binary(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        search_radii = (
            index.reach(vectors_f64, centroid_ids, codes, crowds.angle) + _TOLERANCE
        )
        yield [
            *batch.columns,
            list_ids,
            centroid_ids,
            packed_codes,
            search_radii.astype(np.float32),
            probes,
        ]


def _link_dense_clusters(encoded_df: DataFrame, store: Store) -> DataFrame:
    """Link all vectors of the same length within each dense cluster, returning ``LINK_SUMMARY_SCHEMA`` rows."""
    members = encoded_df.select(
        "vec_id", "copies", "list", F.size("embedding").alias("length")
    )
    cluster_keys = ["list", "length"]
    totals = store(
        members.groupBy(cluster_keys).agg(
            F.min("vec_id").alias("partner"), F.sum("copies").alias("total")
        )
    )
    joined_df = spread_join(members, totals, cluster_keys, "inner", "vec_id")
    return joined_df.selectExpr("vec_id AS node", "partner", "total - copies AS links")


def _should_search(query_list: np.ndarray, target_list: np.ndarray) -> np.ndarray:
    """Choose one search direction for each pair of lists, balanced so that each list searches half of the others."""
    return (query_list <= target_list) == ((query_list + target_list) % 2 == 0)


def _search(
    encoded_df: DataFrame,
    quantizer: Broadcast,
    min_cosine: float,
    shard_vectors: int,
    store: Store,
) -> DataFrame:
    """Shortlist each shard's members and queries using PQ codes, then rerank them using the full vectors."""
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    shard_counts = F.broadcast(
        encoded_df.groupBy("list").agg(
            F.ceil(F.count("*") / shard_vectors).alias("parts")
        )
    )

    def build_shard_id(list_col: str, part_index: Column) -> Column:
        return (F.shiftleft(F.col(list_col).cast("long"), 32) + part_index).alias(
            "shard"
        )

    member_part_index = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    members = encoded_df.join(shard_counts, "list").select(
        build_shard_id("list", member_part_index), "vec_id", "list", "embedding"
    )
    queries = (
        encoded_df.withColumn("probe", F.explode("probes"))
        .join(shard_counts.withColumnRenamed("list", "probe"), "probe")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            build_shard_id("probe", F.col("part")),
            "vec_id",
            "list",
            "centre",
            "codes",
            "reach",
        )
    )
    shortlist = store(
        search_shards(
            members,
            queries,
            partial(_shortlist, quantizer=quantizer),
            _SHORTLIST_SCHEMA,
        )
    )
    # Different vectors may share an id, so restrict each joined row to the shards of its own list or probes.
    allowed_lists = F.when(F.col("is_member"), F.array("list")).otherwise(
        F.col("probes")
    )
    belongs_to_shard = F.array_contains(
        allowed_lists, F.shiftright("shard", 32).cast("int")
    )
    candidates = store(
        shortlist.distinct()
        .join(encoded_df, "vec_id")
        .filter(belongs_to_shard)
        .drop("probes")
    )
    rerank = partial(_rerank_candidates, quantizer=quantizer, min_cosine=min_cosine)
    return search_shards(
        candidates.filter("is_member"),
        candidates.filter("NOT is_member"),
        rerank,
        LINK_SUMMARY_SCHEMA,
    )


class _Shard:
    """The full-precision vectors in one shard of an inverted list."""

    def __init__(self, members: pa.RecordBatch, index: Quantizer):
        self.ids = members["vec_id"].to_numpy()
        self.units = _normalize_vectors(members["embedding"], index.centres.shape[1])
        self._index = index
        self._list = members["list"][0].as_py()

    def candidates(self, visitors: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-member candidate mask from the PQ codes. Within a list, queries match only larger ids."""
        ids, list_ids, centroid_ids, search_radii = arrays.columns_to_numpy(
            visitors, "vec_id", "list", "centre", "reach"
        )
        codes = arrays.from_binary(visitors["codes"])[0].reshape(len(ids), -1)
        candidate_mask = self._index.within_reach(
            centroid_ids, codes, search_radii, self.units.astype(np.float32)
        )
        in_same_list = list_ids == self._list
        candidate_mask[in_same_list] &= ids[in_same_list, None] < self.ids
        return candidate_mask


def _shortlist(
    members: pa.RecordBatch, visitors: Batches, quantizer: Broadcast
) -> Iterator[list]:
    def to_output_columns(rows: pa.RecordBatch, is_member: bool) -> list:
        return [rows["shard"], rows["vec_id"], np.full(len(rows), is_member)]

    shard = _Shard(members, quantizer.value)
    member_mask = np.zeros(len(members), bool)
    for batch in _split_batches(visitors, _CODE_BATCH_SIZE):
        candidate_mask = shard.candidates(batch)
        member_mask |= candidate_mask.any(axis=0)
        yield to_output_columns(batch.filter(candidate_mask.any(axis=1)), False)
    yield to_output_columns(members.filter(member_mask), True)


def _rerank_candidates(
    members: pa.RecordBatch, visitors: Batches, quantizer: Broadcast, min_cosine: float
) -> Iterator[list]:
    shard = _Shard(members, quantizer.value)
    member_dims = members["embedding"].value_lengths().to_numpy()
    accumulator = LinkAccumulator(shard.ids, members["copies"].to_numpy())
    for batch in _split_batches(visitors, _CODE_BATCH_SIZE):
        ids, copies = arrays.columns_to_numpy(batch, "vec_id", "copies")
        query_vectors = _normalize_vectors(batch["embedding"], shard.units.shape[1])
        query_dims = batch["embedding"].value_lengths().to_numpy()
        for query_idx, candidate_mask in enumerate(shard.candidates(batch)):
            candidates = np.flatnonzero(candidate_mask)
            is_match = (
                shard.units[candidates] @ query_vectors[query_idx] >= min_cosine
            ) & (member_dims[candidates] == query_dims[query_idx])
            accumulator.add(ids[query_idx], copies[query_idx], candidates[is_match])
        yield accumulator.of_queries()
    yield accumulator.of_members()
