"""A Bloom filter cascade (Larisch et al., 2017) for exact membership tests over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives from the universe, the
third stores the members that are false positives in the second, and so on until no false positives remain. A key is a
member if it passes an odd number of levels. Keys are 128-bit fingerprints. The cascade grows linearly with the number
of members and only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.arrays import mix64, lengths_to_offsets
from meterwatch.storage.workspace import materialize

MAX_BYTES = 128 << 20
MAX_LEVELS = 64
MAX_ERROR_RATE = 1 / 8


def fingerprint(key: Column) -> Column:
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


@dataclass(frozen=True)
class BloomFilter:
    """The Bloom filter for one level of the cascade."""

    number: int
    probes: int
    words: np.ndarray

    def holds(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        candidates = np.arange(len(high))
        for probe in range(self.probes):
            bit = _bit_index(
                high[candidates], low[candidates], self.number, probe, len(self.words)
            )
            candidates = candidates[self.words[bit >> 6] >> (bit & 63) & 1 == 1]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BloomCascade:
        """Build a cascade that distinguishes the fingerprints in ``members_df`` from all others in ``universe_df``.

        Both inputs have a single ``key`` column and may contain duplicates, and the universe may include members. The
        universe is scanned, but only keys that pass the first level are shuffled. If the cascade would exceed
        ``max_bytes``, ``ValueError`` is raised before the oversized level is collected.
        """
        members_df = materialize(members_df.distinct())
        included_df = members_df
        excluded_df = universe_df
        n_excluded = universe_df.count()
        levels = []
        while n_included := included_df.count():
            error_rate = min(MAX_ERROR_RATE, n_included / max(n_excluded, 1))
            n_words = math.ceil(
                -n_included * math.log(error_rate) / math.log(2) ** 2 / 64
            )
            if (
                len(levels) == MAX_LEVELS
                or n_words * 8 + sum(level.words.nbytes for level in levels) > max_bytes
            ):
                raise ValueError(
                    f"the list does not fit a cascade of {max_bytes} bytes; split it or allow more"
                )
            levels.append(
                _build_bloom_filter(
                    included_df, len(levels), round(-math.log2(error_rate)), n_words
                )
            )
            false_positives_df = excluded_df.where(
                cls((levels[-1],)).contains(F.array("key"))[0]
            ).distinct()
            if excluded_df is universe_df:
                false_positives_df = false_positives_df.join(
                    members_df, "key", "left_anti"
                )
            included_df, excluded_df, n_excluded = (
                materialize(false_positives_df),
                included_df,
                n_included,
            )
        return cls(tuple(levels))

    def contains(self, keys: Column) -> Column:
        """Test each fingerprint in an array for membership. The fingerprints must come from the universe."""

        @F.arrow_udf("array<boolean>")
        def check_membership(key_arrays: pa.Array) -> pa.Array:
            high, low = _split_fingerprints(key_arrays.flatten())
            is_member = np.zeros(len(high), bool)
            candidates = np.arange(len(high))
            for level in self.levels:
                candidates = candidates[level.holds(high[candidates], low[candidates])]
                is_member[candidates] ^= True
            return pa.ListArray.from_arrays(
                lengths_to_offsets(key_arrays.value_lengths().fill_null(0).to_numpy()),
                is_member,
            )

        return check_membership(keys)


def _split_fingerprints(keys: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in keys.flatten()]


def _bit_index(
    high: np.ndarray, low: np.ndarray, level: int, probe: int, n_words: int
) -> np.ndarray:
    return mix64(mix64(high + np.uint64(level << 32 | probe)) ^ low) % np.uint64(
        n_words * 64
    )


def _build_bloom_filter(
    keys_df: DataFrame, level: int, n_probes: int, n_words: int
) -> BloomFilter:
    """Build a Bloom filter for ``keys_df`` on the executors, collecting only the merged bitset to the driver."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.uint64)
        for batch in batches:
            for probe in range(n_probes):
                bit = _bit_index(
                    *_split_fingerprints(batch["key"]), level, probe, n_words
                )
                np.bitwise_or.at(words, bit >> 6, np.uint64(1) << (bit & 63))
        yield pa.record_batch(
            {"place": np.flatnonzero(words), "word": words[words > 0].view(np.int64)}
        )

    merged_df = (
        keys_df.mapInArrow(set_bits, "place long, word long")
        .groupBy("place")
        .agg(F.bit_or("word"))
    )
    word_indices, word_values = (column.to_numpy() for column in merged_df.toArrow())
    words = np.zeros(n_words, np.uint64)
    words[word_indices] = word_values.view(np.uint64)
    return BloomFilter(level, n_probes, words)
