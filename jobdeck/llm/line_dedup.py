"""Remove lines duplicated across many documents, such as menus and licence notices."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobdeck.llm.arrays import (
    mark_group_starts,
    from_list_array,
    columns_to_numpy,
    offsets_to_row_indices,
    slice_batches,
)
from jobdeck.llm.runtime import Batches, write_scratch_table, map_batches, work_tables
from jobdeck.llm.texts import (
    DOCUMENT_KEY,
    document_columns,
    documents,
    join_to_documents,
)

_HASH_COLUMNS = ["hash_high", "hash_low"]
_OCCURRENCE_SCHEMA = (
    "hash_high BIGINT, hash_low BIGINT, doc_id BIGINT, text_hash INT, position INT"
)


def keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document, without shuffling any text.

    Texts are split on line feeds. Each line's deduplication key is the line with surrounding whitespace trimmed and A-Z
    lowercased. If a key appears in at least ``min_documents`` documents, all its occurrences are dropped, except the
    first by id and position when ``keep_first`` is set. Blank lines are always kept.

    The 128-bit key hashes are range-partitioned and sorted by document and position, so the occurrences of a hot key
    can span multiple tasks, and each task streams through its partition in constant memory.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``, the run-length-encoded bitmap of
    kept lines. A null or empty text counts as one blank line. Rows with the same id and text count as one document.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    with work_tables(docs.sparkSession, "line-dedup") as store:
        lines = store(
            map_batches(
                documents(docs),
                _hash_lines,
                f"{_OCCURRENCE_SCHEMA}, is_blank BOOLEAN, is_last BOOLEAN",
            )
        )
        sorted_lines = (
            lines.filter("NOT is_blank")
            .drop("is_blank", "is_last")
            .repartitionByRange(*_HASH_COLUMNS, *DOCUMENT_KEY)
            .sortWithinPartitions(*_HASH_COLUMNS, *DOCUMENT_KEY, "position")
        )
        scan = partial(
            _scan_occurrences, min_documents=min_documents, keep_first=keep_first
        )
        candidates = store(
            map_batches(sorted_lines, scan, f"{_OCCURRENCE_SCHEMA}, is_open BOOLEAN")
        )
        dropped = candidates.filter("NOT is_open").union(
            _resolve_boundary_occurrences(
                candidates.filter("is_open"), min_documents, keep_first
            )
        )
        dropped_positions = dropped.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("position")).alias("gaps")
        )
        bitmaps = (
            lines.filter("is_last")
            .select(*DOCUMENT_KEY, (F.col("position") + 1).alias("n_lines"))
            .join(dropped_positions, DOCUMENT_KEY, "left")
            .dropDuplicates(DOCUMENT_KEY)
            .withColumn("gaps", F.coalesce("gaps", F.array()))
            .select(
                *DOCUMENT_KEY,
                F.col("n_lines").cast("long"),
                F.size("gaps").cast("long").alias("n_dropped"),
                _runs_between(F.col("gaps"), F.col("n_lines")).alias("keep_runs"),
            )
        )
        return write_scratch_table(bitmaps, "keep-bitmaps")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row of ``docs``."""

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    # Passing the lines as an argument splits the text once instead of once per run.
    deduplicated_text = F.transform(F.array(F.split("text", "\n")), join_kept_lines)[0]
    text = F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(deduplicated_text)
    return join_to_documents(documents(docs), bitmaps).select(
        "doc_id", "n_lines", "n_dropped", text.alias("text")
    )


def _hash_lines(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches):
        lines, offsets = from_list_array(pc.split_pattern(batch["text"], "\n"))
        keys = (
            pc.ascii_lower(pc.ascii_trim_whitespace(lines))
            .cast("binary")
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64)
        row_indices = offsets_to_row_indices(offsets)
        positions = np.arange(len(keys)) - offsets[row_indices]
        is_last = positions + 1 == np.diff(offsets)[row_indices]
        yield [
            hashes[0::2],
            hashes[1::2],
            *document_columns(batch, row_indices),
            positions,
            keys == b"",
            is_last,
        ]


def _scan_occurrences(
    batches: Batches, min_documents: int, keep_first: bool
) -> Iterator[list]:
    """Scan sorted occurrences and yield those to drop, plus unresolved ones flagged with ``is_open``.

    A key at a batch boundary may continue in another batch or partition. Its occurrences in the first
    ``min_documents`` documents of this task are left unresolved, while any later ones can safely be dropped.
    """
    previous_row, previous_rank = None, 0
    for batch in batches:
        columns = columns_to_numpy(batch, *_HASH_COLUMNS, *DOCUMENT_KEY, "position")
        is_new_key = mark_group_starts(*columns[:2])
        group_ids = np.cumsum(is_new_key) - 1
        group_starts = np.flatnonzero(is_new_key)
        ranks = np.cumsum(mark_group_starts(*columns[:4]))
        ranks -= ranks[group_starts][group_ids]
        first_row = [column[0] for column in columns[:4]]
        if previous_row and previous_row[:2] == first_row[:2]:
            ranks[group_ids == 0] += previous_rank + (previous_row != first_row)
        previous_row = [column[-1] for column in columns[:4]]
        previous_rank = ranks[-1]

        should_drop = (
            np.maximum.reduceat(ranks, group_starts)[group_ids] + 1 >= min_documents
        )
        if keep_first:
            should_drop &= (ranks > 0) | (
                columns[4] != columns[4][group_starts][group_ids]
            )
        is_unresolved = ((group_ids == 0) | (group_ids == group_ids[-1])) & (
            ranks < max(min_documents, 1)
        )
        yield [
            *batch.filter(should_drop | is_unresolved).columns,
            is_unresolved[should_drop | is_unresolved],
        ]


def _resolve_boundary_occurrences(
    boundary_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the boundary occurrences to drop. Each task contributes only a few occurrences per key."""
    key_window = Window.partitionBy(*_HASH_COLUMNS)
    is_duplicate = F.rank().over(key_window.orderBy(*DOCUMENT_KEY, "position")) > 1
    return (
        boundary_lines.withColumn(
            "rank", F.dense_rank().over(key_window.orderBy(*DOCUMENT_KEY))
        )
        .withColumn(
            "goes",
            (F.max("rank").over(key_window) >= min_documents)
            & (is_duplicate | F.lit(not keep_first)),
        )
        .filter("goes")
        .select(boundary_lines.columns)
    )


def _runs_between(gaps: Column, size: Column) -> Column:
    """Return the ``(start, length)`` runs of positions below ``size``, excluding the sorted positions in ``gaps``."""

    def build_run(previous_gap: Column, next_gap: Column) -> Column:
        return F.struct(
            (previous_gap + 1).alias("start"),
            (next_gap - previous_gap - 1).alias("length"),
        )

    runs = F.zip_with(F.array_prepend(gaps, -1), F.array_append(gaps, size), build_run)
    return F.filter(runs, lambda run: run["length"] > 0)
