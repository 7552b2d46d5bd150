"""NumPy and Arrow helpers for ragged (variable-length) arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that batches of empty strings are also bounded in size.
_ROW_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - counts_to_offsets(counts)[rows]


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from byte offsets and a data buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def single_row_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch with one list column per array."""
    return pa.record_batch(
        {name: list_array([0, len(a)], a) for name, a in columns.items()}
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split all rows into consecutive slices that each exceed ``budget`` by at most one row."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``target_bytes`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        for row_slice in slice_by_budget(sizes, target_bytes):
            yield batch[row_slice]
    # Python workers are reused, and the next task may need this memory outside Arrow.
    pa.default_memory_pool().release_unused()
