"""Remove long duplicate substrings using seed-and-extend matching.

Each sliding window of words selects the n-gram with the minimum fingerprint as its seed (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows select the same seed, so no duplicate is missed. Adjacent windows
usually share a seed, so only about one position in twelve is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm import arrays
from jobdeck.llm.runtime import (
    Batches,
    Store,
    make_arrow_udf,
    write_scratch_table,
    map_batches,
    work_tables,
)
from jobdeck.llm.texts import (
    DOCUMENT_KEY,
    Words,
    document_columns,
    documents,
    join_to_documents,
    mix64,
    sequence_hashes,
)
from jobdeck.operators.skew import spread_join

_DOCUMENT_KEY_SCHEMA = "doc_id BIGINT, text_hash INT"
_SEEDS_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, seed BIGINT, position INT, before INT, after INT"
)
_SEED_CONTEXT_SCHEMA = f"{_DOCUMENT_KEY_SCHEMA}, seed BIGINT, position INT, before INT, blocks BIGINT, flanks BINARY"
_MATCHES_SCHEMA = (
    f"{_DOCUMENT_KEY_SCHEMA}, start INT, end INT, open_seed BIGINT, open_match BIGINT"
)
_RESULT_SCHEMA = "n_words BIGINT, n_removed BIGINT, repeats ARRAY<STRUCT<start: INT, end: INT>>, text STRING"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_repeats(
    docs: DataFrame, min_words: int = 35, seed_words: int = 12, block_seeds: int = 2048
) -> DataFrame:
    """Find every span of at least ``min_words`` words that is duplicated within or across documents.

    Occurrences of a seed are grouped and extended together, avoiding pairwise comparison. A seed with more than
    ``block_seeds`` occurrences is extended in blocks, whose results are then joined. Words are compared by 64-bit
    fingerprints.

    Returns ``doc_id``, ``text_hash`` and the possibly overlapping word ``spans`` for each document with a match.
    Every occurrence is reported, so no tie-breaking is needed, and duplicate rows match each other. Null or empty
    texts have no words. Rows with a null id are dropped, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < seed_words < min_words:
        raise ValueError(
            "a seed must have at least one word, and fewer than the shortest repeat"
        )
    texts = documents(docs)
    with work_tables(docs.sparkSession, "substring-dedup") as store:
        seeds = store(
            map_batches(
                texts,
                partial(_winnow, min_words=min_words, seed_words=seed_words),
                _SEEDS_SCHEMA,
            )
        )
        docs_with_seeds = join_to_documents(
            texts, _find_shared_seeds(seeds, block_seeds, store)
        )
        seed_contexts = (
            map_batches(
                docs_with_seeds,
                partial(_add_seed_context, seed_words=seed_words),
                _SEED_CONTEXT_SCHEMA,
            )
            .repartition(
                "seed", F.pmod(F.xxhash64("doc_id", "position"), F.col("blocks"))
            )
            .sortWithinPartitions("seed")
        )
        matches = store(
            map_batches(
                seed_contexts,
                partial(_extend_seeds, min_words=min_words, seed_words=seed_words),
                _MATCHES_SCHEMA,
            )
        )
        cross_block_matches = _filter_repeated_matches(
            matches.where(F.isnotnull("open_seed")), store
        )
        confirmed_matches = matches.where(F.isnull("open_seed")).unionByName(
            cross_block_matches
        )
        spans = confirmed_matches.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        return write_scratch_table(spans, "repeats")


def remove_repeats(
    docs: DataFrame, duplicate_spans: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Remove the ``duplicate_spans`` returned by ``find_repeats`` from the documents.

    For each row with a non-null id, returns ``doc_id``, the ``extra_cols``, ``n_words``, ``n_removed``, the maximal
    ``repeats`` as ``[start, end)`` word ranges, and the remaining ``text``. Words are removed together with their
    trailing whitespace. The rest of the text is unchanged.
    """
    docs_with_spans = join_to_documents(
        documents(docs, *extra_cols), duplicate_spans, "left"
    )
    cleaned = docs_with_spans.withColumn(
        "cut", make_arrow_udf(docs, _remove_spans, _RESULT_SCHEMA)("text", "spans")
    )
    return cleaned.drop("text_hash", "text", "spans").select("*", "cut.*").drop("cut")


def _winnow(batches: Batches, min_words: int, seed_words: int) -> Iterator[list]:
    """Yield each seed, its position, and how far the windows that selected it extend ``before`` and ``after`` it."""
    ngrams_per_window = min_words - seed_words + 1
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"])
        fingerprints = sequence_hashes(words.hashes(), seed_words)
        # Pack the position into the low bits so that each minimum carries its index and ties resolve to the leftmost.
        rolling_min = (fingerprints & ~_POSITION_MASK) | np.arange(
            len(fingerprints), dtype=np.uint64
        )
        width = 1
        while step := min(width, ngrams_per_window - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        windows, _ = words.windows(min_words)
        selected = (rolling_min[windows] & _POSITION_MASK).astype(np.int64)
        offsets = arrays.find_group_offsets(selected)
        seeds = selected[offsets[:-1]]
        first_window = windows[offsets[:-1]]
        last_window = windows[offsets[1:] - 1]
        rows = np.searchsorted(words.offsets, seeds, "right") - 1
        extents = [seeds - first_window, last_window + ngrams_per_window - 1 - seeds]
        yield [
            *document_columns(batch, rows),
            fingerprints[seeds].view(np.int64),
            seeds - words.offsets[rows],
            *extents,
        ]


def _find_shared_seeds(seeds: DataFrame, block_seeds: int, store: Store) -> DataFrame:
    """Collect each document's ``seeds`` that occur more than once in the corpus, with each seed's block count."""
    num_blocks = F.ceil(F.col("count") / block_seeds).alias("blocks")
    shared_seeds = store(
        seeds.groupBy("seed").count().where("count > 1").select("seed", num_blocks)
    )
    seeds_agg = F.collect_set(
        F.struct("seed", "position", "before", "after", "blocks")
    ).alias("seeds")
    return store(
        spread_join(seeds, shared_seeds, ["seed"], "inner", "doc_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(seeds_agg)
    )


def _add_seed_context(batches: Batches, seed_words: int) -> Iterator[list]:
    """Yield one row per shared seed occurrence, with the word fingerprints of its left and right context."""
    for batch in arrays.slice_batches(batches):
        words = Words(batch["text"])
        seeds, offsets = arrays.from_list_array(batch["seeds"])
        seed, position, before, after, num_blocks = (
            field.to_numpy() for field in seeds.flatten()
        )
        rows = arrays.offsets_to_row_indices(offsets)
        starts = words.offsets[rows] + position
        context_ranges = np.column_stack(
            [starts - before, starts + seed_words]
        ), np.column_stack([before, after])
        context_hashes = words.hashes()[arrays.ranges(*map(np.ravel, context_ranges))]
        packed_context = arrays.to_binary(
            context_hashes, arrays.lengths_to_offsets(before + after)
        )
        yield [
            *document_columns(batch, rows),
            seed,
            position,
            before,
            num_blocks,
            packed_context,
        ]


def _extend_seeds(batches: Batches, min_words: int, seed_words: int) -> Iterator[list]:
    """Extend each seed occurrence in both directions and yield the span over which it matches other occurrences.

    Column ``a`` of ``window_hashes`` fingerprints the window with ``a`` words to the left of the seed and the rest of
    ``min_words`` to the right. If a seed may also occur in another batch, each distinct window is also emitted once as
    an open match, to be resolved across batches.
    """
    max_extension = min_words - seed_words
    extensions = np.arange(max_extension + 1)
    for batch in arrays.slice_batches(batches, "flanks"):
        seed, position, before, num_blocks = arrays.columns_to_numpy(
            batch, "seed", "position", "before", "blocks"
        )
        context, offsets = arrays.from_binary(batch["flanks"], np.uint64)
        split = (offsets[:-1] + before)[:, None]
        after = np.diff(offsets) - before
        left_hashes = _prefix_fingerprints(
            context.take(split - extensions[1:], mode="clip"), first_salt=0
        )
        right_hashes = _prefix_fingerprints(
            context.take(split + extensions[:-1], mode="clip"), first_salt=max_extension
        )
        window_hashes = (left_hashes + right_hashes[:, ::-1]).view(np.int64) + seed[
            :, None
        ]
        rows, left_lengths = np.nonzero(
            (extensions <= before[:, None])
            & (max_extension - extensions <= after[:, None])
        )
        candidates = pd.Index(window_hashes[rows, left_lengths])
        starts = position[rows] - left_lengths

        duplicate_indices = np.flatnonzero(candidates.duplicated(keep=False))
        group_offsets = arrays.find_group_offsets(rows[duplicate_indices])
        rightmost = duplicate_indices[group_offsets[:-1]]
        leftmost = duplicate_indices[group_offsets[1:] - 1]
        null_keys = [pa.nulls(len(leftmost), pa.int64())] * 2
        yield [
            *document_columns(batch, rows[leftmost]),
            starts[leftmost],
            starts[rightmost] + min_words,
            *null_keys,
        ]

        may_span_batches = (num_blocks > 1) | (seed == seed[0]) | (seed == seed[-1])
        is_open = may_span_batches[rows] & ~candidates.duplicated()
        rows, starts = rows[is_open], starts[is_open]
        yield [
            *document_columns(batch, rows),
            starts,
            starts + min_words,
            seed[rows],
            candidates[is_open].to_numpy(),
        ]


def _filter_repeated_matches(open_matches: DataFrame, store: Store) -> DataFrame:
    """Keep open matches emitted more than once. Common passages emit one per block, which can skew the join."""
    join_keys = ["open_seed", "open_match"]
    duplicate_keys = store(
        open_matches.groupBy(join_keys).count().where("count > 1").select(join_keys)
    )
    return spread_join(open_matches, duplicate_keys, join_keys, "inner", "doc_id")


def _prefix_fingerprints(word_hashes: np.ndarray, first_salt: int) -> np.ndarray:
    """Return a matrix whose column ``n`` is the fingerprint of the first ``n`` words of each row."""
    salts = mix64(
        np.arange(first_salt, first_salt + word_hashes.shape[1], dtype=np.uint64)
    )
    return np.pad(np.cumsum(mix64(word_hashes + salts), axis=1), [(0, 0), (1, 0)])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": texts, "spans": spans})
    return pa.concat_arrays(
        [
            _remove_batch_spans(batch_slice)
            for batch_slice in arrays.slice_batches([batch])
        ]
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> pa.StructArray:
    """Merge each document's overlapping matches into maximal spans and remove them from the text."""
    words = Words(batch["text"])
    spans, offsets = arrays.from_list_array(batch["spans"])
    rows = arrays.offsets_to_row_indices(offsets)
    starts, ends = (
        np.sort(field.to_numpy() + words.offsets[rows]) for field in spans.flatten()
    )
    is_span_start = arrays.mark_group_starts(rows) | (starts > np.roll(ends, 1))
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    separator_positions = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], separator_positions[rows]
        )
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[separator_positions] = keep_mask[
        arrays.ranges(byte_starts, byte_lengths)
    ] = False
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    removed_words, removed_bytes = (
        arrays.lengths_to_offsets(lengths)[span_offsets]
        for lengths in (ends - starts, byte_lengths)
    )
    text = arrays.to_binary(
        words.data[keep_mask],
        words.text_starts - np.arange(len(offsets)) - removed_bytes,
    )

    bounds = [
        pa.array(bound - words.offsets[rows], pa.int32()) for bound in (starts, ends)
    ]
    columns = {
        "n_words": words.counts,
        "n_removed": np.diff(removed_words),
        "repeats": arrays.to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
        ),
        "text": text.view(pa.large_string()).cast(batch["text"].type),
    }
    return pa.record_batch(columns).to_struct_array()
