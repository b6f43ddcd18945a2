"""Encode vectors as binary codes by iterative quantisation (Gong and Lazebnik, 2011) and derive Hamming table keys."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_COMPONENTS = 128
MIN_CODE_BITS = 256
MIN_KEY_BITS, MAX_KEY_BITS = 8, 32
MAX_TABLES = 256
BUCKET_ROWS = 128
ITERATIONS = 30
RADIUS_DEVIATIONS = 4


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn a rotation that minimises the binary quantisation error of centred ``points``, from a random start."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation.astype(points.dtype))
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class Quantiser:
    """Encodes centred, rotated vectors as sign bits. Each code yields ``tables`` hash keys of ``key_bits`` bits."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> Quantiser:
        """Fit a quantiser on a ``sample`` of unit vectors, sized to index ``n_vectors`` from the same distribution.

        Key length grows with the dataset to keep buckets small. The number of hash tables is chosen to reach the
        target ``recall`` for pairs exactly at the cosine similarity ``threshold``. Codes longer than the vector
        dimension concatenate several rotations.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_COMPONENTS:]
        points = centred @ components
        flip_probs = (
            _row_angles(
                points,
                (_synthesise_neighbours(sample, threshold, rng) - centre) @ components,
            )
            / np.pi
        )
        target_bits = min(
            max(MIN_KEY_BITS, round(math.log2(n_vectors / BUCKET_ROWS))), MAX_KEY_BITS
        )
        key_bits, n_tables = _choose_table_layout(flip_probs, target_bits, recall)
        n_rotations = math.ceil(
            max(n_tables * key_bits, MIN_CODE_BITS) / points.shape[1]
        )
        points_f32 = points.astype(np.float32)
        projection = np.hstack(
            [components @ learn_rotation(points_f32, rng) for _ in range(n_rotations)]
        )
        expected_flips = projection.shape[1] * flip_probs.max()
        return cls(
            centre,
            projection,
            n_tables,
            key_bits,
            math.ceil(expected_flips + RADIUS_DEVIATIONS * expected_flips**0.5),
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as bits. If their dimension differs from the sample's, the fitted rows are cycled."""
        rows = np.arange(vectors.shape[1]) % len(self.centre)
        return (vectors - self.centre[rows]) @ self.projection[rows] > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's key in each hash table."""
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _row_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(
        np.clip((unit_vectors(left) * unit_vectors(right)).sum(axis=1), -1, 1)
    )


def _synthesise_neighbours(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour of each vector at the given cosine similarity, in a direction in which the sample varies."""
    directions = (
        rng.permutation(sample)
        - rng.permutation(sample)
        + rng.normal(0, 1e-6, sample.shape)
    )
    directions -= sample * (directions * sample).sum(axis=1, keepdims=True)
    return cosine * sample + math.sqrt(1 - cosine**2) * unit_vectors(directions)


def _choose_table_layout(
    flip_probs: np.ndarray, target_bits: int, recall: float
) -> tuple[int, int]:
    """Choose the longest keys, then the fewest tables, that reach ``recall`` given the bit-flip probabilities."""
    for key_bits in range(target_bits, 0, -1):
        miss_probs = (1 - (1 - flip_probs) ** key_bits)[:, None] ** np.arange(
            1, MAX_TABLES + 1
        )
        feasible = np.flatnonzero(miss_probs.mean(axis=0) <= 1 - recall)
        if len(feasible):
            return key_bits, int(feasible[0]) + 1
    return 0, 1
