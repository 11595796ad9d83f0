"""NumPy helpers for 64-bit hashes and flat arrays segmented into contiguous groups."""

import numpy as np

# SplitMix64 multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def salted_hash(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash `values` with a salt. The hash is collision-free for a fixed salt."""
    hashes = values.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
    hashes += np.asarray(salt).astype(np.uint64, copy=False)
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def scale(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Map hashes uniformly to [0, size), preserving order. `size` must be less than 2 ** 32."""
    return ((hashes >> 32) * np.asarray(size).astype(np.uint64, copy=False) >> 32).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each group's start offset, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group independently of the others. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def exclusive_prefix_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of integer `values` within each group."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[:-1] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
