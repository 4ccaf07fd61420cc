"""Task-side NumPy helpers for ragged arrays stored as flat values and segment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. Booleans are summed as integers."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        (
            [0],
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1,
            [len(sorted_values)],
        )
    )


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def count_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute :func:`count_unique` per segment, returning the distinct values, their counts and the new offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for ``targets``, returning their indices and a mask of which were found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )
