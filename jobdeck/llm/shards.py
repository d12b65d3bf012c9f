"""Search an index that is partitioned into shards of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.arrays import columns_to_numpy, find_group_offsets
from jobdeck.llm.runtime import Batches, map_batches

Search = Callable[[pa.RecordBatch, Batches], Iterable[list]]

LINK_SUMMARY_SCHEMA = "node BIGINT, partner BIGINT, links BIGINT"


class LinkAccumulator:
    """Aggregate one shard's links into link counts and partner edges that preserve connected components.

    Each linked query or index member produces one ``LINK_SUMMARY_SCHEMA`` row, regardless of how many links it has.
    Link counts are weighted by the number of copies that each linked node represents.
    """

    def __init__(self, ids: np.ndarray, copy_counts: np.ndarray):
        self._ids, self._copies = ids, copy_counts
        self._groups = ids.copy()
        self._links = np.zeros(len(ids), np.int64)
        self._queries: list[tuple] = []

    def add(
        self,
        query_id: int,
        query_copy_count: int,
        member_indices: np.ndarray | list[int],
    ) -> None:
        if len(member_indices):
            self._links[member_indices] += query_copy_count
            root_group, *other_groups = np.unique(self._groups[member_indices])
            self._groups[np.isin(self._groups, other_groups)] = root_group
            self._queries.append(
                (query_id, root_group, self._copies[member_indices].sum())
            )

    def of_queries(self) -> list[np.ndarray]:
        """Return and clear the link summaries of the queries added since the last call."""
        rows, self._queries = self._queries, []
        return list(np.array(rows, np.int64).reshape(-1, 3).T)

    def of_members(self) -> list[np.ndarray]:
        return [
            column[self._links > 0] for column in (self._ids, self._groups, self._links)
        ]


def search_shards(
    index: DataFrame, queries: DataFrame, search: Search, schema: str
) -> DataFrame:
    """Call ``search`` for each ``shard`` with its index rows and a stream of the queries routed to it.

    Only one shard's index rows are held in memory at a time, so a shard may receive any number of queries.
    """

    def search_partition(batches: Batches) -> Iterator[list]:
        indexed_shard, index_batch = None, None
        for (shard, is_query), slices in groupby(
            _split_by_shard(batches), itemgetter(0)
        ):
            if not is_query:
                indexed_shard = shard
                index_batch = pa.concat_batches([batch for _, batch in slices])
            elif shard == indexed_shard:
                yield from search(index_batch, (batch for _, batch in slices))

    combined = index.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    return map_batches(
        deal(combined, "shard").sortWithinPartitions("shard", "is_query"),
        search_partition,
        schema,
    )


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _split_by_shard(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        shards, is_query = columns_to_numpy(batch, "shard", "is_query")
        offsets = find_group_offsets(shards, is_query)
        for start, end in zip(offsets, offsets[1:]):
            yield (shards[start], is_query[start]), batch.slice(start, end - start)
