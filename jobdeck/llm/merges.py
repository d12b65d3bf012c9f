"""Apply a BPE merge list as a streaming transducer with bounded lookahead.

Unread bytes can affect only a bounded suffix of the preceding tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so a word of any length can be encoded with a fixed-size sliding window.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from jobdeck.llm.arrays import lengths_to_offsets, offsets_to_row_indices, ranges

_NO_MERGE = np.iinfo(np.int32).max
_LOOKAHEADS_PER_WINDOW = 4
# Words per vectorized batch, sized so that their windows fit in the CPU cache.
_WORD_BATCH_SIZE = 8192


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokenization can change with more input.

    Instability starts at the end of the input. A merge propagates it back over its left token if its right token can
    start with a token that an earlier merge made unstable. The bound is the longest such chain in the merge list.
    """
    lookahead_by_token: dict[str, int] = {}
    for left, right in merges:
        right_lookahead = max(
            lookahead_by_token.get(right[:size], 0) for size in range(1, len(right) + 1)
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), right_lookahead + len(left)
        )
    return max(lookahead_by_token.values(), default=0)


class MergeTransducer:
    """Encodes word bytes as token ids. ``alphabet`` maps each byte value to its character in the vocabulary."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[tuple[str, str]],
        alphabet: str,
        word_end: str,
    ):
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, pair in enumerate(merges)
            for token in pair
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead can be derived"
            )
        self._id_count = max(vocabulary.values()) + 1
        self._inner = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final = np.array(
            [vocabulary[char + word_end] for char in alphabet], np.int32
        )
        pair_keys = [
            vocabulary[left] * self._id_count + vocabulary[right]
            for left, right in merges
        ]
        self._pairs = pd.Index(pair_keys, np.int64)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._widths = np.ones(self._id_count, np.int64)
        for left, right in merges:
            self._widths[vocabulary[left + right]] = (
                self._widths[vocabulary[left]] + self._widths[vocabulary[right]]
            )
        self.lookahead = sufficient_lookahead(merges)
        self.window = _LOOKAHEADS_PER_WINDOW * self.lookahead + int(self._widths.max())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of words as a ragged array of token ids."""
        n_words = len(offsets) - 1
        emitted = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        for start in range(0, n_words, _WORD_BATCH_SIZE):
            emitted.extend(
                self._stream(
                    data,
                    offsets,
                    np.arange(start, min(start + _WORD_BATCH_SIZE, n_words)),
                )
            )
        token_ids, word_indices = map(np.concatenate, zip(*emitted))
        return token_ids[np.argsort(word_indices, kind="stable")], lengths_to_offsets(
            np.bincount(word_indices, minlength=n_words)
        )

    def _stream(self, data: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray):
        """Yield token ids as they become stable, with their word indices. The only state per word is its cursor."""
        cursors = offsets[word_indices]
        ends = offsets[word_indices + 1]
        while (is_active := cursors < ends).any():
            word_indices = word_indices[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]
            sizes = np.minimum(ends - cursors, self.window)
            is_last_window = cursors + sizes == ends
            window_bytes = data[ranges(cursors, sizes)]
            window_offsets = lengths_to_offsets(sizes)
            symbols = self._inner[window_bytes]
            last_positions = window_offsets[1:][is_last_window] - 1
            symbols[last_positions] = self._final[window_bytes[last_positions]]
            token_ids, positions = self._merge(symbols, sizes)
            window_indices = offsets_to_row_indices(window_offsets)[positions]
            widths = self._widths[token_ids]
            is_stable = is_last_window[window_indices] | (
                positions + widths + self.lookahead
                <= window_offsets[window_indices + 1]
            )
            yield token_ids[is_stable], word_indices[window_indices[is_stable]]
            cursors = cursors + np.bincount(
                window_indices, widths * is_stable, len(word_indices)
            ).astype(np.int64)

    def _merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in each window in rank order. Return the token ids and their starting byte positions."""
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(sizes):
            window_offsets = lengths_to_offsets(sizes)
            ranks[window_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, window_offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks != _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            tokens[positions[finished_indices]] = symbols[finished_indices]
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = -1
            is_active[pair_starts + 1] = False
            sizes = np.add.reduceat(is_active, window_offsets[:-1], dtype=np.int32)[
                min_ranks != _NO_MERGE
            ]
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            ranks = ranks[active_indices]
            positions = positions[active_indices]
            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols.take(stale_indices + 1, mode="wrap")
            )
        starts = np.flatnonzero(tokens >= 0)
        return tokens[starts], starts

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left_ids.astype(np.int64) * self._id_count + right_ids
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    overlaps_previous = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps_previous.any():
        return pair_starts
    return pair_starts[
        (
            pair_starts
            - np.maximum.accumulate(np.where(overlaps_previous, 0, pair_starts))
        )
        % 2
        == 0
    ]
