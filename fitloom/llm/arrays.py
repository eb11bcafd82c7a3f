"""Vectorized NumPy helpers for flat arrays made up of many short, contiguous runs."""

import numpy as np


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any column differs from its previous element."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``start_mask``."""
    starts = start_mask.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(start_mask)
    return starts, ends - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return offsets + np.arange(len(offsets))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding window minimum in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
