"""NumPy and Arrow helpers that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and row offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the bytes of ``values`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into elements and row offsets, treating nulls as empty."""
    return column.flatten(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices whose total size exceeds ``limit`` by at most one row."""
    starts, counts = runs(changes(sizes_to_offsets(sizes)[:-1] // limit))
    for start, count in zip(starts.tolist(), counts.tolist()):
        yield batch.slice(start, count)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from split_batch(batch, sizes, target_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive item sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return (
        starts,
        np.concatenate((starts[1:], (len(is_run_start),)))[: len(starts)] - starts,
    )


def widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine values for sliding windows of ``width`` into windows of ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, a bijection where each bit depends on all input bits."""
    mixed = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    combined = earlier * _GOLDEN_RATIO_64
    combined ^= combined >> 32
    combined += later
    return combined
