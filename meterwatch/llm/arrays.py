"""Sort, group and search rows stored as parallel NumPy columns, within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Columns = Sequence[np.ndarray]

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Columns) -> np.ndarray:
    """Return a 64-bit hash of each row. The high bits are the best distributed."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO
    return hashes


def is_run_start(columns: Columns) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment lengths, return each element's segment index and its position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def argsort_rows(columns: Columns) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    NumPy's sort is several times faster than argsort, so the columns and the row index are packed into one word.
    """
    n_rows = len(columns[0])
    index_bits = max(n_rows - 1, 1).bit_length()
    order = None
    for key, key_bits in _pack_sort_keys(columns, 64 - index_bits):
        key = key if order is None else key[order]
        if key_bits + index_bits > 64:
            permutation = np.argsort(key, kind="stable")
        else:
            key <<= index_bits
            key |= np.arange(n_rows, dtype=np.uint64)
            key.sort()
            key &= (1 << index_bits) - 1
            permutation = key.view(np.int64)
        order = permutation if order is None else order[permutation]
    return order


def _pack_sort_keys(columns: Columns, max_bits: int) -> list[tuple[np.ndarray, int]]:
    packed_keys: list[tuple[np.ndarray, int]] = []
    for column in reversed(columns):
        key = column.astype(np.uint64)
        key_bits = int(column.max(initial=0)).bit_length()
        if packed_keys and packed_keys[-1][1] + key_bits <= max_bits:
            lower_key, lower_bits = packed_keys.pop()
            key <<= lower_bits
            key |= lower_key
            key_bits += lower_bits
        packed_keys.append((key, key_bits))
    return packed_keys


def distinct(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to one of them."""
    return deduplicate_adjacent(columns, argsort_rows(columns))


def deduplicate_adjacent(
    columns: Columns, order: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the rows in ``order`` without consecutive duplicates, and each input row's index in the result."""
    ordered_columns = [column.take(order) for column in columns]
    is_start = is_run_start(ordered_columns)
    run_starts = np.flatnonzero(is_start)
    ranks = is_start.astype(np.int32)
    inverse = np.empty(len(order), np.int32)
    ranks[:1] = 0
    inverse[order] = np.cumsum(ranks, out=ranks)
    return [column.take(run_starts) for column in ordered_columns], inverse


def sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the exact integer sum for each of ``n_groups`` groups."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def min_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the minimum integer in each of ``n_groups`` groups."""
    minimums = np.full(n_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def look_up(keys: Columns, values: Columns, query_keys: Columns) -> list[np.ndarray]:
    """Look up the values for ``query_keys`` in a table sorted by its unique ``keys``. Return 0 for missing keys."""
    if not len(keys[0]):
        return [np.zeros(len(query_keys[0]), column.dtype) for column in values]
    packed_keys, packed_queries = keys[0].astype(np.uint64), query_keys[0].astype(
        np.uint64
    )
    positions = np.zeros(len(packed_queries), np.int64)
    found = np.ones(len(packed_queries), bool)

    def search() -> None:
        """Advance to the first row matching the key columns so far. The previous search has usually found it."""
        pending = np.flatnonzero(found & (packed_keys[positions] != packed_queries))
        positions[pending] = np.minimum(
            np.searchsorted(packed_keys, packed_queries[pending]), len(packed_keys) - 1
        )
        found[pending] = packed_keys[positions[pending]] == packed_queries[pending]

    for key_column, query_column in zip(keys[1:], query_keys[1:]):
        bits = int(max(key_column.max(), query_column.max(initial=0))).bit_length()
        if (
            int(max(packed_keys[-1], packed_queries.max(initial=0))).bit_length() + bits
            > 64
        ):
            search()
            packed_keys = np.cumsum(is_run_start([packed_keys]), dtype=np.uint64)
            packed_queries = packed_keys[positions]
        packed_keys, packed_queries = (
            packed_keys << bits | key_column,
            packed_queries << bits | query_column,
        )
    search()
    return [column[positions] * found for column in values]
