"""NumPy helpers for hashing and ragged arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``starts[i] : starts[i] + counts[i]``, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(counts) - counts))[range_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of ``columns`` and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct rows of ``columns`` in ascending lexicographic order."""
    run_starts = is_run_start(*columns)
    columns = [column[run_starts] for column in columns]
    order = np.lexsort(columns[::-1])
    order = order[is_run_start(*(column[order] for column in columns))]
    return [column[order] for column in columns]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i] : offsets[i + 1]]``. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node in a forest by pointer jumping. A root is its own parent."""
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return parents
