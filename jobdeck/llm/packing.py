"""Pack tokenized documents into fixed-capacity training sequences, without splitting documents that fit."""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.arrays import lengths_to_offsets
from jobdeck.llm.bpe import TOKEN_ID_DTYPE
from jobdeck.llm.runtime import write_scratch_table
from jobdeck.sources.shipping import ship_library

_NO_ITEM = -1
# With more shards than this, a task packs several shards sequentially.
_MAX_TASKS = 1 << 15


def split_into_chunks(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split them into chunks of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (the chunk index), ``start``, ``length`` and the chunk's ``token_ids``. A document
    with empty or null ``token_ids`` produces one chunk containing only the end token.
    """
    id_size = TOKEN_ID_DTYPE.itemsize
    ids = F.concat(
        F.coalesce("token_ids", F.lit(b"")),
        F.lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes()),
    )
    chunk_starts = F.sequence(F.lit(1), F.length("ids"), F.lit(capacity * id_size))
    chunks = F.transform(
        chunk_starts, lambda start: F.substring("ids", start, capacity * id_size)
    )
    return (
        encoded.select("doc_id", ids.alias("ids"))
        .select("doc_id", F.posexplode(chunks).alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.length("token_ids") / id_size).cast("long").alias("length"),
            "token_ids",
        )
    )


def pack(
    chunks: DataFrame, capacity: int, shard_pieces: int = 16_384, max_sweeps: int = 4
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, heuristically minimizing the number of sequences.

    Chunks are distributed evenly into shards of about ``shard_pieces`` rows, regardless of their ids, and
    ``pack_lengths`` packs each shard using only the lengths. Sharding overhead is less than one sequence per shard.

    Every row is assigned once, including duplicates, and chunks of equal length are processed in input order. A chunk
    whose ``length`` is null, negative or above the capacity gets null in both columns. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Empty input returns no rows.
    """
    ship_library(chunks.sparkSession)
    chunk_struct = F.struct("*").alias("piece")
    with_row_ids = chunks.drop("sequence_id", "offset").select(
        chunk_struct, F.monotonically_increasing_id().alias("row")
    )
    staged_chunks = write_scratch_table(with_row_ids, "pieces")
    n_shards = max(-(-staged_chunks.count() // shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        lengths = shard["length"].to_numpy()
        bins = pack_lengths(lengths, capacity, max_sweeps)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        cumulative_offsets = lengths_to_offsets(lengths[order])[:-1]
        offsets = cumulative_offsets - cumulative_offsets[np.searchsorted(bins, bins)]
        sequence_ids = bins * n_shards + key[0].as_py()
        return pa.table(
            {
                "row": shard["row"].take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        staged_chunks.select("row", F.col("piece.length").cast("long").alias("length"))
        .filter(F.col("length").between(0, capacity))
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int"))
        .repartitionById(min(n_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "row BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return staged_chunks.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed chunks into one row per sequence, with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int, max_sweeps: int) -> np.ndarray:
    """Assign each item to a bin using best-fit decreasing followed by local search.

    Each sweep visits the underfull bins, emptiest first, and moves or swaps items with other bins (up to two for two)
    while that increases the sum of squared bin loads. This shifts load towards fuller bins until lighter ones empty.
    The search stops at the lower bound on the bin count, when a sweep changes nothing, or after ``max_sweeps``.
    """
    search = _LocalSearch(lengths, best_fit(lengths, capacity), capacity)
    min_bins = max(
        -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
    )
    for _ in range(max_sweeps):
        previous_fills = search.fills.copy()
        for source_bin in np.argsort(previous_fills, kind="stable"):
            while (
                0 < search.fills[source_bin] < capacity
                and np.count_nonzero(search.fills) > min_bins
            ):
                if not search.exchange(source_bin):
                    break
        if np.array_equal(previous_fills, search.fills):
            break
    return np.unique(search.bins, return_inverse=True)[1]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin that can hold it (best-fit decreasing)."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_index = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_id = (
            bins_by_free_space.pop(best_index)
            if best_index < len(bins_by_free_space)
            else (capacity, len(bins_by_free_space))
        )
        bins[item] = bin_id
        insort(bins_by_free_space, (free_space - length, bin_id))
    return bins


class _LocalSearch:
    """Bin assignments, plus each underfull bin's swap candidates: sets of zero to two items, deduplicated by load."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.bins = bins
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        # The appended zero is the length of the _NO_ITEM sentinel.
        self._lengths = np.append(lengths, 0)
        self._capacity = capacity
        self._offers = np.hstack(
            [self._offers_of(bin_id) for bin_id in range(len(self.fills))]
        )

    def exchange(self, source_bin: int) -> bool:
        """Apply the best improving swap that moves load out of ``source_bin``. Return whether one was found."""
        target_bins, incoming_loads = self._offers[:2]
        outgoing = self._offers[:, target_bins == source_bin]
        largest_feasible = (
            np.searchsorted(
                outgoing[1],
                self._capacity - self.fills[target_bins] + incoming_loads,
                "right",
            )
            - 1
        )
        load_deltas = np.where(
            target_bins == source_bin,
            0,
            np.maximum(outgoing[1, largest_feasible] - incoming_loads, 0),
        )
        gains = load_deltas * (
            self.fills[target_bins] - self.fills[source_bin] + load_deltas
        )
        best = gains.argmax()
        if gains[best] <= 0:
            return False
        target_bin = target_bins[best]
        for items, destination in [
            (outgoing[2:, largest_feasible[best]], target_bin),
            (self._offers[2:, best], source_bin),
        ]:
            self.bins[items[items != _NO_ITEM]] = destination
        self.fills[[target_bin, source_bin]] += [load_deltas[best], -load_deltas[best]]
        unchanged = self._offers.compress(
            (target_bins != source_bin) & (target_bins != target_bin), axis=1
        )
        self._offers = np.hstack(
            [unchanged, self._offers_of(source_bin), self._offers_of(target_bin)]
        )
        return True

    def _offers_of(self, bin_id: int) -> np.ndarray:
        """Return a bin's swap candidates by ascending load, as four rows: bin id, load, first item, second item."""
        if not 0 < self.fills[bin_id] < self._capacity:
            return np.empty((4, 0), np.int64)
        items = np.flatnonzero(self.bins == bin_id)
        items = items[np.argsort(self._lengths[items], kind="stable")]
        is_candidate = (
            np.arange(len(items))
            - np.searchsorted(self._lengths[items], self._lengths[items])
            < 2
        )
        candidate_items = np.append([_NO_ITEM, _NO_ITEM], items[is_candidate])
        pairs = candidate_items[np.array(np.triu_indices(len(candidate_items), 1))]
        loads, pair_indices = np.unique(
            self._lengths[pairs].sum(axis=0), return_index=True
        )
        return np.vstack([np.full(len(loads), bin_id), loads, pairs[:, pair_indices]])
