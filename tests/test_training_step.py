"""Tests for the memory overhead and numerical accuracy of a training step."""

import tracemalloc

import numpy as np

from meterwatch.functions.network import Adam, Network, _BatchBuffers
from meterwatch.parameters import TrainingParams


def test_gradient_avoids_batch_sized_allocations():
    network = Network.random(TrainingParams().layer_sizes(13), seed=1)
    batch = np.random.default_rng(0).normal(size=(8192, 13))
    buffers = _BatchBuffers(network, len(batch))
    tracemalloc.start()
    try:
        gradient = buffers.gradient(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 2
    np.testing.assert_allclose(
        gradient * len(batch), network.summed_gradient(batch), atol=1e-9
    )


def test_training_step_does_not_cast_relu_masks_or_copy_adam_moments():
    initial_network = Network.random(TrainingParams().layer_sizes(13), seed=1)
    network = Network(initial_network.sizes, initial_network.values.astype(np.float32))
    batch = np.random.default_rng(0).normal(size=(256, 13)).astype(np.float32)
    buffers = _BatchBuffers(network, len(batch))
    optimiser = Adam(network.values, rate=0.001)
    optimiser.step(buffers.gradient(batch))
    tracemalloc.start()
    try:
        optimiser.step(buffers.gradient(batch))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < network.values.nbytes / 2


def test_adam_matches_reference_formula_exactly():
    values, expected, first_moment, second_moment = np.zeros((4, 100), np.float32)
    optimiser = Adam(values, rate=0.001)
    for step, gradient in enumerate(
        np.random.default_rng(0).normal(size=(20, 100)).astype(np.float32), start=1
    ):
        optimiser.step(gradient)
        first_moment += (1 - 0.9) * (gradient - first_moment)
        second_moment += (1 - 0.999) * (gradient * gradient - second_moment)
        expected -= (
            0.001
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )
    np.testing.assert_array_equal(values, expected)
