"""Helpers for ragged arrays, stored as flat values plus row ``offsets``, and for converting them to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobdeck.llm.runtime import Batches


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def select(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the values of each row by ``mask`` and return the new values and offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit groups of consecutive equal rows."""
    return np.append(np.flatnonzero(mark_group_starts(*columns)), len(columns[0]))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array containing the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a string or binary column as ``dtype`` values plus offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices with about ``max_bytes`` in ``column``. Oversized rows are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + 1
        )
        num_slices = -(-byte_offsets[-1] // max_bytes)
        boundaries = find_group_offsets(
            byte_offsets[:-1] * num_slices // byte_offsets[-1]
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
