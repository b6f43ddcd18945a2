"""Tests for autoencoder numerics and stored model validation."""

import pickle

import numpy as np
import pytest

from meterwatch.functions.network import Adam, Network
from meterwatch.operators.training import NETWORK_COLUMNS
from meterwatch.parameters import TrainingParams
from meterwatch.session import create_local_dataframe
from meterwatch.sources.models import load_latest_model


def test_default_network_initialises_with_bounded_weights_and_zero_biases():
    network = Network.random(TrainingParams().layer_sizes(13), seed=42)
    params = network.to_lists()
    assert len(network.values) == 2229
    assert not any(map(any, params["biases"]))
    assert 0.95 < np.abs(params["weights"][0]).max() / np.sqrt(6 / (13 + 32)) <= 1


def test_hidden_layers_use_relu_and_output_layer_is_linear():
    network = Network.from_lists([[[1], [1]], [[-1, 2]]], [[-1], [0, 1]])
    assert network.squared_differences(
        np.array([[1.0, 2.0], [-3.0, 0.0]])
    ).tolist() == [[9, 9], [9, 1]]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random((4, 6, 2, 4), seed=1)
    vectors = rng.normal(size=(700, 4))
    network.values += rng.normal(0, 0.1, len(network.values))

    def loss(delta):
        return Network(network.sizes, network.values + delta).errors(vectors).sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-7 for step in np.eye(len(network.values)) * 1e-7
    ]
    np.testing.assert_allclose(
        network.summed_gradient(vectors), expected, rtol=1e-5, atol=1e-5
    )


def test_adam_step_equals_learning_rate_for_constant_gradient():
    values = np.zeros(3)
    optimiser = Adam(values, rate=0.001)
    for _ in range(5):
        optimiser.step(np.array([40.0, -0.5, 0.0]))
    np.testing.assert_allclose(values, [-0.005, 0.005, 0], rtol=1e-6)


def test_reconstruction_error_is_independent_of_later_vectors():
    network = Network.random((13, 8, 13), seed=1)
    vectors = np.random.default_rng(0).normal(size=(2000, 13))
    for num_rows in (0, 1, 513, 1025):
        np.testing.assert_array_equal(
            network.errors(vectors[:num_rows]), network.errors(vectors)[:num_rows]
        )


def test_layers_remain_views_after_pickle_round_trip():
    network = pickle.loads(pickle.dumps(Network.random((2, 1, 2), seed=1)))
    network.values[:] = 0
    assert not network.layers[0].any()


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([], "empty"),
        ([(1, [], [])], "between 1 and"),
        ([(1, [[[1.0, 1.0]] * 3], [[0.0, 0.0]])], "layer 1 that does not map 2 inputs"),
        ([(1, [[[1.0]] * 2], [[0.0]])], "1 outputs for 2 features"),
        ([(1, [[[1.0, 1.0]] * 2], [[0.0, 0.0]] * 2)], "different numbers of layers"),
        ([(1, [[[1.0, float("inf")]] * 2], [[0.0, 0.0]])], "not finite"),
    ],
)
def test_rejects_invalid_stored_model(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_latest_model(
            create_local_dataframe(spark, rows, f"model_id bigint, {NETWORK_COLUMNS}"),
            features=2,
        )


@pytest.mark.parametrize("largest", [1.0, 1e200])
def test_summed_error_matches_with_and_without_gradient(largest):
    network = Network.random((13, 8, 13), seed=1)
    vectors = np.random.default_rng(0).normal(size=(700, 13))
    vectors[5, 5] = largest
    with np.errstate(all="ignore"):
        actual = [
            network.summed_error(vectors),
            network.summed_error_and_gradient(vectors)[0],
        ]
    np.testing.assert_allclose(actual, network.errors(vectors).sum(), rtol=1e-12)
