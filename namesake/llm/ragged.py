"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose weight, excluding the last row, is below `limit`."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return itertools.starmap(
        slice, itertools.pairwise([*starts.tolist(), len(weights)])
    )


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each query is in `sorted_values`, and its index (only valid if found)."""
    if not len(sorted_values):
        return np.zeros(queries.shape, dtype=bool), np.zeros(
            queries.shape, dtype=np.int64
        )
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return sorted_values[indices] == queries, indices


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each list as a binary value.

    Spark transfers a binary value in a single copy, whereas it copies arrays element by element.
    """
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into flat values and list lengths."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize
