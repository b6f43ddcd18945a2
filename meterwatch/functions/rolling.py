"""Trailing-window statistics for one block of readings. NaN indicates insufficient history.

Spark recomputes a sliding window frame for every row and does not support a median over one. These routines compute
the statistics incrementally or with vectorized operations, on bounded-size blocks that Spark has split and shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pandas.api.indexers import BaseIndexer

# Windows are evaluated in batches of roughly this many values, to fit in the CPU cache.
VALUES_PER_BATCH = 1 << 16

# Larger values are scaled down by a power of two before squaring, which avoids overflow without losing precision.
MAX_SAFE_TO_SQUARE = 1e100


class _PrecomputedWindowIndexer(BaseIndexer):
    def get_window_bounds(
        self, num_values=0, min_periods=None, center=None, closed=None, step=None
    ):
        return self.starts, np.arange(1, num_values + 1, dtype=np.int64)


def median_since(values: np.ndarray, starts: np.ndarray, min_values: int) -> np.ndarray:
    """Return the median of ``values[starts[i]:i + 1]`` for each index ``i``. ``starts`` must be non-decreasing."""
    indexer = _PrecomputedWindowIndexer(starts=starts.astype(np.int64))
    return (
        pd.Series(values).rolling(indexer, min_periods=min_values).median().to_numpy()
    )


def trailing_median(values: np.ndarray, window: int, min_values: int) -> np.ndarray:
    """Return the rolling median of the last ``window`` values."""
    return median_since(
        values, np.maximum(np.arange(len(values)) - window + 1, 0), min_values
    )


def held_median(
    values: np.ndarray, first_seq: int, window: int, min_values: int, hold: int
) -> np.ndarray:
    """Approximate the rolling median by sampling it at every ``hold``-th reading of the series and forward-filling.

    Fewer than ``hold`` values in the window change between samples, which bounds the rank error. Partial windows use
    the exact median. Missing values are only allowed at the start.
    """
    first_full_idx = int(np.isnan(values).sum()) + window - 1
    first_sample_idx = first_full_idx + -(first_seq + first_full_idx) % hold
    warm_up_medians = trailing_median(values[:first_sample_idx], window, min_values)
    if first_sample_idx >= len(values):
        return warm_up_medians
    windows = sliding_window_view(values, window)[first_sample_idx - window + 1 :: hold]
    middle_indices = [(window - 1) // 2, window // 2]
    medians = np.concatenate(
        [
            np.sort(batch)[:, middle_indices].mean(axis=1)
            for batch in _split_batches(windows)
        ]
    )
    return np.concatenate([warm_up_medians, np.repeat(medians, hold)])[: len(values)]


def get_scale_factors(magnitudes: np.ndarray) -> np.ndarray:
    """Return the divisors that make values up to these magnitudes safe to square."""
    return np.where(
        magnitudes > MAX_SAFE_TO_SQUARE, np.ldexp(0.5, np.frexp(magnitudes)[1]), 1.0
    )


def rolling_mean_std(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sample standard deviation of the last ``window`` values.

    Each window is computed relative to its own last value. A constant window therefore has a standard deviation of
    exactly 0, and an extreme outlier causes no rounding error after it leaves the window.
    """
    warm_up = np.full(min(window - 1, len(values)), np.nan)
    means, stds = [warm_up], [warm_up]
    if len(values) >= window:
        needs_scaling = np.abs(values).max() > MAX_SAFE_TO_SQUARE
        for batch in _split_batches(sliding_window_view(values, window)):
            scale = (
                get_scale_factors(np.abs(batch).max(axis=1)) if needs_scaling else 1.0
            )
            batch = batch / scale[:, None] if needs_scaling else batch
            offsets = batch - batch[:, -1:]
            mean_offset = offsets.mean(axis=1)
            offsets -= mean_offset[:, None]
            means.append((batch[:, -1] + mean_offset) * scale)
            std = (
                np.sqrt(np.square(offsets, out=offsets).sum(axis=1) / (window - 1))
                * scale
            )
            stds.append(np.minimum(std, np.finfo(float).max))
    return np.concatenate(means), np.concatenate(stds)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the boundaries between runs of equal values, including both ends of the array."""
    return np.concatenate([[True], values[1:] != values[:-1], [True]])


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the length of the run of equal values that contains it."""
    lengths = np.diff(np.flatnonzero(find_run_boundaries(values)))
    return np.repeat(lengths, lengths)


def _split_batches(windows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(windows, windows.size // VALUES_PER_BATCH + 1)
