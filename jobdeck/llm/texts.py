"""Document helpers, whitespace tokenization, and 64-bit fingerprints of words and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.arrays import from_binary, lengths_to_offsets, ranges

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Composite key that links a position to its source text, even if two different texts share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and ``extra_cols``, dropping null ids. Null texts become empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results to their documents. Results grow with the corpus, so always use a sort-merge join."""
    return docs.join(
        results.hint("merge"),
        [key for key in DOCUMENT_KEY if key in results.columns],
        how,
    )


def document_columns(batch: pa.RecordBatch, row_indices: np.ndarray) -> list[pa.Array]:
    """Return the ``DOCUMENT_KEY`` columns for the given rows of a batch."""
    return batch.select(DOCUMENT_KEY).take(row_indices).columns


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sequence_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the fingerprint of every n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


class Words:
    """A batch of texts tokenized into words on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``, where text ``i`` begins at ``text_starts[i]`` and is
    followed by one separator space. Its word indices range from ``offsets[i]`` to ``offsets[i + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        self.data, self.text_starts = from_binary(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a fingerprint of each word, hashing eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(self.initials(8) + lengths.view(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                self._eight_bytes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def initials(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes of each word, packed into an integer."""
        return (
            self._eight_bytes[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, num_bytes)]
        )

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of all word windows that fit within one text, and per-text offsets into them."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return ranges(self.offsets[:-1], window_counts), lengths_to_offsets(
            window_counts
        )

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        """A strided view that reads a little-endian uint64 at every byte offset."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))
