"""Passing standardised ``features`` through autoencoders, and turning the errors into alarms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.functions.network import Network
from meterwatch.operators.joins import cogroup
from meterwatch.operators.percentiles import exact_percentile
from meterwatch.operators.series import Series
from meterwatch.session import map_concurrently
from meterwatch.storage.workspace import materialize


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def deserialize_networks(models: pa.Table) -> list[Network]:
    """The network in each row of a model table."""

    def network(weights: pa.ListScalar, biases: pa.ListScalar) -> Network:
        matrices = [
            as_matrix(layer.values, len(bias)) for layer, bias in zip(weights, biases)
        ]
        return Network.from_lists(matrices, [bias.values.to_numpy() for bias in biases])

    return list(map(network, models["weights"], models["biases"]))


def reconstruction_error(network: Network) -> Column:
    """The mean squared difference between ``features`` and their reconstruction by one network for all rows."""

    @F.arrow_udf("double")
    def ae_error(features: pa.Array) -> pa.Array:
        return pa.array(network.errors(as_matrix(features, network.sizes[0])))

    return ae_error("features")


def reconstruction_errors(networks: Sequence[Network]) -> Column:
    """An array of each row's errors under several networks."""

    @F.arrow_udf("array<double>")
    def ae_errors(features: pa.Array) -> pa.Array:
        vectors = as_matrix(features, networks[0].sizes[0])
        return as_vectors(
            np.column_stack([network.errors(vectors) for network in networks])
        )

    return ae_errors("features")


def squared_differences(network: Network) -> Column:
    """An array of what each feature contributes to a row's error."""

    @F.arrow_udf("array<double>")
    def differences(features: pa.Array) -> pa.Array:
        return as_vectors(
            network.squared_differences(as_matrix(features, network.sizes[0]))
        )

    return differences("features")


def with_per_series_errors(vectors: Series, networks: DataFrame) -> Series:
    """Replace ``features`` by the ``ae_error`` under each series' own network. Series without one drop out.

    A fleet's networks are too many to broadcast and too large to join to every row, so each block meets one copy.
    """

    def score(block: pa.Table, models: pa.Table) -> pa.Table:
        if not models.num_rows:
            return pa.table({})
        (network,), block = deserialize_networks(models), block.sort_by("seq")
        errors = network.errors(as_matrix(block["features"], network.sizes[0]))
        return block.drop_columns("features").append_column(
            "ae_error", pa.array(errors)
        )

    copies = vectors.sizes.spread(networks.select(*vectors.keys, "weights", "biases"))
    schema = StructType([*vectors.rows.drop("features").schema]).add(
        "ae_error", "double"
    )
    pairs = cogroup(
        vectors.rows, copies, vectors.sizes.shuffle_keys, vectors.sizes.tasks()
    )
    return vectors.with_rows(pairs.applyInArrow(score, schema))


def with_multi_model_errors(
    vectors: Series,
    width: int,
    networks: Sequence[DataFrame],
    inputs: Sequence[list[int]],
) -> Series:
    """Like ``with_own_errors``, for several tables of the same series' ``networks``, and still with one shuffle.

    The networks of each table read its ``inputs``, which are places in ``features``. ``ae_errors`` has one per table.
    """

    def score(block: pa.Table, models: pa.Table) -> pa.Table:
        if not models.num_rows:
            return pa.table({})
        block = block.sort_by("seq")
        own = deserialize_networks(models.sort_by("table_no"))
        matrix = as_matrix(block["features"], width)
        errors = [
            network.errors(matrix.take(places, axis=1))
            for network, places in zip(own, inputs, strict=True)
        ]
        return block.drop_columns("features").append_column(
            "ae_errors", as_vectors(np.column_stack(errors))
        )

    numbered = (
        table.withColumn("table_no", F.lit(number))
        for number, table in enumerate(networks)
    )
    copies = vectors.sizes.spread(reduce(DataFrame.unionByName, numbered))
    schema = StructType(
        [
            *vectors.rows.drop("features").schema,
            *StructType.fromDDL("ae_errors array<double>"),
        ]
    )
    pairs = cogroup(
        vectors.rows, copies, vectors.sizes.shuffle_keys, vectors.sizes.tasks()
    )
    return vectors.with_rows(pairs.applyInArrow(score, schema))


def with_multi_model_alarms(errors: Series, percentiles: Sequence[float]) -> Series:
    """Add ``ae_anoms``: whether each of the materialized ``ae_errors`` reaches the threshold at its percentile."""
    places = range(len(percentiles))

    def thresholds(place: int) -> DataFrame:
        own = fit_thresholds(
            errors.with_columns(ae_error=F.col("ae_errors")[place]), percentiles[place]
        )
        return own.withColumn("place", F.lit(place))

    found = reduce(
        DataFrame.unionByName,
        map_concurrently(errors.rows.sparkSession, thresholds, places),
    )
    in_order = F.sort_array(F.collect_list(F.struct("place", "threshold")))[
        "threshold"
    ].alias("thresholds")
    attached = errors.attach(found.groupBy(*errors.keys).agg(in_order))
    alarms = F.array(
        *(F.col("ae_errors")[place] >= F.col("thresholds")[place] for place in places)
    )
    return attached.with_columns(ae_anoms=alarms).drop("thresholds")


def meets_threshold(errors: np.ndarray, threshold: float) -> np.ndarray:
    """The ``ae_anom`` that ``with_alarms`` gives, for errors that are already in one task. NaN is above all numbers."""
    return np.isnan(errors) | (errors >= threshold)


def fit_thresholds(errors: Series, percentile: float | Column) -> DataFrame:
    """Per series the ``threshold``: the exact percentile of the ``ae_error`` of its ``is_train`` rows."""
    return materialize(
        exact_percentile(errors.where("is_train"), "ae_error", percentile, "threshold")
    )


def with_alarms(
    errors: Series, thresholds: DataFrame, tolerance: float = 0.0
) -> Series:
    """Add the ``threshold`` and ``ae_anom``: the error reaches it, or falls short by no more than ``tolerance``.

    ``thresholds`` must hold no other series than these.
    """
    attached = errors.attach(thresholds.select(*errors.keys, "threshold"))
    return attached.with_columns(
        ae_anom=F.col("ae_error") >= F.col("threshold") - tolerance
    )


def combined_flag(both_needed: Column) -> Column:
    """The verdict of the two detectors together."""
    z_anom = F.col("z_anom")
    ae_anom = F.col("ae_anom")
    return F.when(both_needed, z_anom & ae_anom).otherwise(z_anom | ae_anom)
