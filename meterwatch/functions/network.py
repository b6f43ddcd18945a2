"""A small dense autoencoder in NumPy, operating on the feature vectors of one block or shard."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import islice, pairwise, repeat

import numpy as np

# Decay rates for Adam's two moments, and the epsilon added to its denominator (Kingma and Ba, 2015).
ADAM_DECAY = (0.9, 0.999)
ADAM_EPSILON = 1e-7

# Vectors per scoring batch, sized to keep layer activations in the CPU cache.
SCORING_BATCH_SIZE = 512

# Inputs and residuals are clipped to this magnitude so that extreme outliers have a large but finite error.
MAX_ABS_DIFFERENCE = 1e140

# Buffers are aligned to this boundary so that SIMD loads don't span two cache lines.
CACHE_LINE_BYTES = 64


class Network:
    """A fully connected network with ReLU hidden layers and a linear output.

    All parameters are stored in the flat vector ``values``, which tasks exchange and average. Each entry in ``layers``
    is a view into it, with one row per input and a final row of biases.
    """

    def __init__(self, sizes: Sequence[int], values: np.ndarray):
        self.sizes = tuple(sizes)
        self.values = values
        ends = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)]
        )
        self.layers = [
            part.reshape(-1, fan_out)
            for part, fan_out in zip(np.split(values, ends[:-1]), sizes[1:])
        ]

    def __reduce__(self):
        return type(self), (self.sizes, self.values)

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> Network:
        """Initialize a network with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
        rng = np.random.default_rng(seed)
        weights = [
            rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape))
            for shape in pairwise(sizes)
        ]
        return cls.from_lists(weights, [np.zeros(size) for size in sizes[1:]])

    @classmethod
    def from_lists(cls, weights: Sequence, biases: Sequence) -> Network:
        """Build a network from ``weights[layer][input][output]`` and ``biases[layer][output]``."""
        sizes = [len(weights[0]), *map(len, biases)]
        layers = [
            np.vstack([matrix, bias]).ravel() for matrix, bias in zip(weights, biases)
        ]
        return cls(sizes, np.concatenate(layers).astype(np.float64))

    def to_lists(self) -> dict[str, list]:
        """Return the parameters as the ``weights`` and ``biases`` columns of a model table."""
        return {
            "weights": [layer[:-1].tolist() for layer in self.layers],
            "biases": [layer[-1].tolist() for layer in self.layers],
        }

    def squared_differences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared reconstruction error for each vector and feature.

        The last batch is padded so that each result is bit-identical regardless of the vectors that follow it.
        """
        buffers = _BatchBuffers(self, SCORING_BATCH_SIZE)
        clipped = vectors.clip(-MAX_ABS_DIFFERENCE, MAX_ABS_DIFFERENCE)
        padded = np.pad(clipped, ((0, -len(vectors) % SCORING_BATCH_SIZE), (0, 0)))
        for batch in _split_batches(padded):
            batch[:] = buffers.forward(batch).T
        return padded[: len(vectors)].clip(-MAX_ABS_DIFFERENCE, MAX_ABS_DIFFERENCE) ** 2

    def errors(self, vectors: np.ndarray) -> np.ndarray:
        return self.squared_differences(vectors).mean(axis=1)

    def summed_error(self, vectors: np.ndarray) -> float:
        """Return the total reconstruction error, computed in the input dtype without copying the full input."""
        network = Network(self.sizes, self.values.astype(vectors.dtype))
        batches = _split_batches(vectors)
        buffers_by_size = {
            rows: _BatchBuffers(network, rows) for rows in set(map(len, batches))
        }
        residuals = (buffers_by_size[len(batch)].forward(batch) for batch in batches)
        return self._bounded(
            sum(float(np.vdot(residual, residual)) for residual in residuals), vectors
        )

    def summed_gradient(self, vectors: np.ndarray) -> np.ndarray:
        """Return the gradient of the total reconstruction error, in the same layout as ``values``."""
        return self.summed_error_and_gradient(vectors)[1]

    def summed_error_and_gradient(
        self, vectors: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total reconstruction error and its gradient in one forward and backward pass."""
        batches = _split_batches(vectors)
        sum_squares = 0.0
        gradient = np.zeros_like(self.values)
        buffers_by_size = {
            rows: _BatchBuffers(self, rows) for rows in set(map(len, batches))
        }
        for batch in batches:
            residual = buffers_by_size[len(batch)].forward(batch)
            sum_squares += np.vdot(residual, residual)
            gradient += buffers_by_size[len(batch)].backward(residual) * len(batch)
        return self._bounded(sum_squares, vectors), gradient

    def _bounded(self, sum_squares: float, vectors: np.ndarray) -> float:
        """Convert ``sum_squares`` to the total error, recomputing with clipping if it is large enough to need it."""
        if sum_squares < MAX_ABS_DIFFERENCE:
            return sum_squares / self.sizes[0]
        return self.errors(vectors.astype(np.float64)).sum()

    def trained(
        self,
        vectors: np.ndarray,
        epochs: int,
        batch_size: int,
        rate: float,
        seed: Sequence[int],
    ) -> Network:
        """Return a copy trained with mini-batch Adam, reshuffling the data every epoch."""
        state = train_epochs(
            self.sizes,
            self.untrained_state(),
            vectors,
            range(epochs),
            batch_size,
            rate,
            seed,
        )
        return Network(self.sizes, state[: len(self.values)])

    def untrained_state(self) -> np.ndarray:
        """Return the initial state for ``train_epochs``: ``values`` followed by Adam's two moments, set to zero."""
        return np.concatenate([self.values, np.zeros(2 * len(self.values))])


def train_epochs(
    sizes: Sequence[int],
    state: np.ndarray,
    vectors: np.ndarray,
    epochs: range,
    batch_size: int,
    rate: float,
    seed: Sequence[int],
) -> np.ndarray:
    """Train for ``epochs`` in float32 and return the new ``state``. Resuming between epochs gives identical results."""
    state = state.astype(np.float32).reshape(3, -1)
    vectors = vectors.astype(np.float32, copy=False)
    shuffled = np.empty(vectors.shape, np.float32)
    network = Network(sizes, state[0])
    batches = _split_batches(shuffled, batch_size)
    optimizer = Adam(network.values, rate)
    optimizer.moments, optimizer.steps = state[1:], epochs.start * len(batches)
    buffers_by_size = {
        rows: _BatchBuffers(network, rows) for rows in set(map(len, batches))
    }
    permutations = map(np.random.default_rng(seed).permutation, repeat(len(vectors)))
    for permutation in islice(permutations, epochs.start, epochs.stop):
        vectors.take(permutation, axis=0, out=shuffled, mode="clip")
        for batch in batches:
            optimizer.step(buffers_by_size[len(batch)].gradient(batch))
        optimizer.drop_vanished_moments()
    return state.ravel().astype(np.float64)


class Adam:
    """Adam optimizer with bias correction. Each step updates ``values`` in place without allocating arrays."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values = values
        self.rate = rate
        self.steps = 0
        self.moments, self.spare, self.uptake = np.zeros(
            (3, 2, len(values)), values.dtype
        )
        self.uptake.T[:] = [1 - decay for decay in ADAM_DECAY]

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = ADAM_DECAY
        moments, scratch = self.moments, self.spare
        update, denominator = scratch[0], scratch[1]
        self.steps += 1
        update[:] = gradient
        np.square(gradient, denominator)
        scratch -= moments
        scratch *= self.uptake
        moments += scratch
        np.sqrt(np.divide(moments[1], 1 - beta2**self.steps, denominator), denominator)
        denominator += ADAM_EPSILON
        np.multiply(moments[0], self.rate / (1 - beta1**self.steps), update)
        update /= denominator
        self.values -= update

    def drop_vanished_moments(self) -> None:
        """Flush tiny first moments to zero. For dead units they decay to subnormals, which are much slower on CPUs."""
        first_moment = self.moments[0]
        first_moment[np.abs(first_moment) < 1e-20] = 0


class _BatchBuffers:
    """Reusable buffers for a fixed batch size, with one column per vector and a final row of ones for the biases.

    Batches are so cheap that allocation and slicing would add noticeable overhead, so both happen once, up front.
    Bool-to-number casts are avoided for the same reason: the ReLU mask is the sign (0 or 1) of an activation's integer
    view, and is multiplied into the integer view of its delta.
    """

    def __init__(self, network: Network, rows: int):
        layers = network.layers
        ends = np.cumsum([size + 1 for size in network.sizes[:-1]])
        float_dtype = network.values.dtype
        int_dtype = np.dtype(f"i{network.values.itemsize}")
        activation_buffer, mask_buffer = (
            _allocate_aligned((ends[-1], rows), dtype)
            for dtype in (float_dtype, int_dtype)
        )
        activation_buffer[ends - 1] = 1
        layer_inputs = np.split(activation_buffer, ends[:-1])
        relu_masks = [part[:-1] for part in np.split(mask_buffer, ends[:-1])]
        activations = [inputs[:-1] for inputs in layer_inputs]
        self.inputs = activations[0]
        self.difference = _allocate_aligned(activations[0].shape, float_dtype)
        self.hidden = activation_buffer[ends[0] :].view(int_dtype)
        self.active = mask_buffer[ends[0] :]
        self.slopes = Network(network.sizes, np.empty_like(network.values))

        zeros, *scratch = _allocate_aligned((3, max(network.sizes), rows), float_dtype)
        zeros[:] = 0
        deltas = [scratch[depth % 2][:size] for depth, size in enumerate(network.sizes)]
        self.delta = deltas[-1]
        self.upward = [
            (layer.T, inputs, outputs, zeros[: len(outputs)])
            for layer, inputs, outputs in zip(layers, layer_inputs, activations[1:])
        ]
        self.top = layers[-1].T, layer_inputs[-1], self.difference
        self.slope_of = [
            (inputs, delta.T, grad)
            for inputs, delta, grad in zip(layer_inputs, deltas[1:], self.slopes.layers)
        ]
        delta_mask_pairs = [
            (delta.view(int_dtype), relu_mask)
            for delta, relu_mask in zip(deltas, relu_masks)
        ]
        self.downward = [
            (
                self.slope_of[depth],
                layers[depth][:-1],
                deltas[depth + 1],
                deltas[depth],
                delta_mask_pairs[depth],
            )
            for depth in reversed(range(1, len(layers)))
        ]

    def forward(self, batch: np.ndarray) -> np.ndarray:
        """Return the residual (reconstruction minus input) in a buffer that the next batch overwrites."""
        self.inputs[:] = batch.T
        for weights, inputs, outputs, zeros in self.upward:
            np.maximum(weights.dot(inputs, outputs), zeros, out=outputs)
        return np.subtract(np.dot(*self.top), self.inputs, out=self.difference)

    def gradient(self, batch: np.ndarray) -> np.ndarray:
        """Return the gradient of the batch's mean squared error."""
        return self.backward(self.forward(batch))

    def backward(self, residual: np.ndarray) -> np.ndarray:
        """Backpropagate the ``residual`` from the most recent ``forward`` call and return the gradient."""
        np.multiply(residual, 2 / residual.size, out=self.delta)
        np.sign(self.hidden, self.active)
        for (
            (inputs, delta, grad),
            weights,
            output_delta,
            input_delta,
            (delta_bits, relu_mask),
        ) in self.downward:
            inputs.dot(delta, grad)
            weights.dot(output_delta, input_delta)
            delta_bits *= relu_mask
        np.dot(*self.slope_of[0])
        return self.slopes.values


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    buffer = np.empty(math.prod(shape) + CACHE_LINE_BYTES, dtype)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def _split_batches(
    vectors: np.ndarray, rows: int = SCORING_BATCH_SIZE
) -> list[np.ndarray]:
    return [vectors[start : start + rows] for start in range(0, len(vectors), rows)]
