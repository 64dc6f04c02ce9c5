"""NumPy helpers for flattened ragged arrays and hashing."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each integer list, or 0 for an empty list."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate((np.zeros(1, prefix_sums.dtype), prefix_sums))[offsets]
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def to_list_array(
    values: np.ndarray | pa.Array, parent_idx: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Build an Arrow list array from flattened values and their ascending parent list indices."""
    offsets = np.searchsorted(parent_idx, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
