"""T-occurrence search in inverted lists (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms", 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

from jobdeck.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_group_offsets,
)

# Cost of a probe relative to a merge step, as measured in the paper.
_PROBE_COST = 0.0085
_MAX_PROBES_PER_BATCH = 1 << 18


class InvertedIndex:
    """Maps each token to a sorted posting list of set ids. ``offsets`` delimits the sets within ``tokens``.

    Tokens with identical posting lists, such as all shingles of a shared passage, share one list that is weighted by
    the number of tokens.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        set_ids = offsets_to_row_indices(offsets)[order].tolist()
        bounds = find_group_offsets(tokens[order])
        list_ids: dict[tuple[int, ...], int] = {}
        spans = zip(bounds[:-1].tolist(), bounds[1:].tolist())
        self._tokens = tokens[order][bounds[:-1]]
        self._list_of = np.array(
            [
                list_ids.setdefault(tuple(set_ids[start:end]), len(list_ids))
                for start, end in spans
            ]
        )
        self._lists = list(list_ids)
        self._lengths = np.array([len(postings) for postings in self._lists])
        self._set_count = len(offsets) - 1
        # Flatten all lists into one sorted array, so a single binary search call can probe many lists for many sets.
        self._postings = offsets_to_row_indices(
            lengths_to_offsets(self._lengths)
        ) * self._set_count + np.concatenate(self._lists)

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray, eligible_ids: list[int]
    ) -> Iterator[int]:
        """Yield, in order, the ``eligible_ids`` whose overlap with ``tokens`` meets their entry in ``min_overlaps``.

        Implements DivideSkip. The longest posting lists are excluded from the merge, but few enough that any match
        must still occur in the short lists. The short lists are merged, and only the resulting candidates are probed
        in the long ones. ``eligible_ids`` must be sorted. The caller may remove ids from it in place between results
        to skip more sets.
        """
        if not eligible_ids:
            return
        positions = np.searchsorted(self._tokens, tokens).clip(
            max=len(self._tokens) - 1
        )
        list_ids, weights = np.unique(
            self._list_of[positions[self._tokens[positions] == tokens]],
            return_counts=True,
        )
        threshold = int(min_overlaps[eligible_ids].min())
        if weights.sum() < threshold:
            return
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        max_long_weight = min(
            threshold - 1,
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        num_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, "right"))
        short_lists = [self._lists[list_id] for list_id in list_ids[num_long:]]
        candidates = merge_skip(
            short_lists,
            weights[num_long:].tolist(),
            threshold - int(weights[:num_long].sum()),
            eligible_ids,
        )

        batch_size = 1
        while batch := list(islice(candidates, batch_size)):
            set_ids, overlaps = np.array(batch).T
            probes = list_ids[:num_long, None] * self._set_count + set_ids
            hits = (
                self._postings.take(
                    np.searchsorted(self._postings, probes), mode="clip"
                )
                == probes
            )
            yield from set_ids[
                overlaps + weights[:num_long] @ hits >= min_overlaps[set_ids]
            ].tolist()
            batch_size = min(
                4 * batch_size, _MAX_PROBES_PER_BATCH // (num_long + 1) + 1
            )


def merge_skip(
    posting_lists: list, weights: list[int], threshold: int, eligible_ids: list[int]
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted posting lists, yielding ``(id, weight)`` for each eligible id that reaches ``threshold``.

    An id's weight is the total weight of the lists that contain it. When it is below the threshold, further lists are
    popped as long as the combined weight stays below it, and all popped lists skip ahead by binary search.
    """
    heap = [
        (postings[0], list_index) for list_index, postings in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap:
        set_id, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == set_id:
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= threshold:
            if _first_at_least(eligible_ids, set_id) == set_id:
                yield set_id, weight
            target = _first_at_least(eligible_ids, set_id + 1)
        else:
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            target = _first_at_least(eligible_ids, heap[0][0]) if heap else None
        if target is None:
            return
        for list_index in popped:
            if (
                next_id := _first_at_least(posting_lists[list_index], target)
            ) is not None:
                heappush(heap, (next_id, list_index))


def _first_at_least(values, lower_bound: int) -> int | None:
    index = bisect_left(values, lower_bound)
    return values[index] if index < len(values) else None
