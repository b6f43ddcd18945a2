"""Load autoencoders from a table of ``model_id``, ``weights[layer][input][output]`` and ``biases[layer][output]``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterwatch.functions.network import Network

# The network is serialized with every scoring task, so its size is checked before it is collected to the driver.
MAX_WEIGHTS = 1_000_000


@dataclass(frozen=True)
class StoredModel:
    model_id: int
    network: Network


def load_latest_model(models: DataFrame, features: int) -> StoredModel:
    """Load and validate the model with the highest id. Its input and output dimensions must equal ``features``."""
    row = _apply_size_limit(models).orderBy(F.desc("model_id")).first()
    if row is None:
        raise ValueError("the model table is empty")
    return _parse_and_validate_model(row, features)


def iter_models(models: DataFrame, features: int) -> Iterator[StoredModel]:
    """Iterate over all models, applying the same validation as ``load_latest_model``."""
    return (
        _parse_and_validate_model(row, features)
        for row in _apply_size_limit(models).toLocalIterator()
    )


def _apply_size_limit(models: DataFrame) -> DataFrame:
    model_size = F.greatest(
        F.size(F.flatten(F.flatten("weights"))), F.size(F.flatten("biases"))
    )
    limited_cols = (
        F.when(model_size <= MAX_WEIGHTS, F.col(name)).alias(name)
        for name in ("weights", "biases")
    )
    return models.select("model_id", *limited_cols)


def _parse_and_validate_model(row: Row, features: int) -> StoredModel:
    def require(condition: bool, message: str) -> None:
        if not condition:
            raise ValueError(f"model {row.model_id} {message}")

    require(
        bool(row.weights and row.biases),
        f"must have between 1 and {MAX_WEIGHTS} weights",
    )
    require(
        len(row.weights) == len(row.biases),
        "has weights and biases for different numbers of layers",
    )
    input_dim = features
    for layer_no, (matrix, bias) in enumerate(zip(row.weights, row.biases), start=1):
        has_valid_shape = len(matrix) == input_dim and all(
            len(weights) == len(bias) for weights in matrix
        )
        require(
            has_valid_shape,
            f"has a layer {layer_no} that does not map {input_dim} inputs to {len(bias)} outputs",
        )
        input_dim = len(bias)
    require(input_dim == features, f"gives {input_dim} outputs for {features} features")
    network = Network.from_lists(row.weights, row.biases)
    require(np.isfinite(network.values).all(), "holds numbers that are not finite")
    return StoredModel(row.model_id, network)
