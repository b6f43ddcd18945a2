"""Train one autoencoder per series.

Each series' fit rows are partitioned into shards of about ``TrainingParams.shard_rows`` rows. Shards train in parallel,
and their weights and Adam moments are averaged every few epochs (federated averaging, McMahan et al., 2017). With a
single shard this reduces to plain Adam and needs no averaging rounds. Every epoch uses every fit row, and the result
is independent of the block size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwatch.functions.network import Network, train_epochs
from meterwatch.operators.joins import partitioned_merge_join, can_broadcast
from meterwatch.operators.scoring import as_matrix
from meterwatch.operators.series import Series
from meterwatch.operators.shards import pack_shards, sum_vectors, unpack_shard
from meterwatch.parameters import TrainingParams
from meterwatch.session import map_concurrently
from meterwatch.storage.workspace import materialize

FIT = "fit"
VALIDATION = "validation"
EXCLUDED = "excluded"
NETWORK_COLUMNS = "weights array<array<array<double>>>, biases array<array<double>>"
EPOCHS_BETWEEN_AVERAGES = 5


@dataclass(frozen=True)
class TrainingVariant:
    """A training configuration: the network's ``inputs``, as indices into ``features``, and its ``params``."""

    inputs: list[int]
    params: TrainingParams


def fit_fraction(validation_share: float) -> Decimal:
    """Return the fraction of training rows that update the weights, as a Decimal to avoid floating-point error."""
    return 1 - Decimal(str(validation_share))


def fit_validation_indices(
    table: pa.Table, validation_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fit and validation row indices of a sorted in-memory series, split as in ``with_roles``."""
    train_indices = np.flatnonzero(table["is_train"].to_numpy())
    num_fit_rows = int(len(train_indices) * fit_fraction(validation_share))
    return train_indices[:num_fit_rows], train_indices[num_fit_rows:]


def train_one_shard(vectors: np.ndarray, params: TrainingParams, seed: int) -> Network:
    network = Network.random(params.layer_sizes(vectors.shape[1]), seed)
    return network.trained(
        vectors, params.epochs, params.batch_size, params.learning_rate, [seed, 0]
    )


def with_roles(series: Series, validation_share: float) -> Series:
    """Add each row's ``role`` and its series' ``fit_rows``, holding out the latest ``is_train`` rows for validation."""
    training = (
        series.where("is_train")
        .keep()
        .with_running_sum("place", F.lit(1), total="training_rows")
    )
    num_fit_rows = F.floor(
        F.col("training_rows") * F.lit(fit_fraction(validation_share))
    )
    last_fit_df = training.rows.where(F.col("place") == num_fit_rows)
    cutoffs_df = materialize(
        last_fit_df.select(
            *series.keys,
            F.col("place").alias("fit_rows"),
            F.col("seq").alias("last_fit"),
        )
    )
    role = (
        F.when(~F.col("is_train"), EXCLUDED)
        .when(F.col("seq") <= F.col("last_fit"), FIT)
        .otherwise(VALIDATION)
    )
    return series.attach(cutoffs_df, "left").with_columns(role=role).drop("last_fit")


def train_networks(
    vectors: Series, num_features: int, params: TrainingParams
) -> DataFrame:
    """Train one network per series and return its ``weights`` and ``biases``.

    Each row needs a ``features`` array of length ``num_features`` and its series' row count in ``fit_rows``. An
    optional ``seed`` column overrides ``params.seed``.
    """
    return train_variants(
        vectors, num_features, [TrainingVariant(list(range(num_features)), params)]
    )[0]


def train_variants(
    vectors: Series, num_features: int, variants: Sequence[TrainingVariant]
) -> list[DataFrame]:
    """Return the ``train_networks`` result for each variant. Variants with the same ``shard_rows`` share shards."""
    trainers = {
        size: _make_trainer(vectors, num_features, size)
        for size in {variant.params.shard_rows for variant in variants}
    }

    def train(variant: TrainingVariant) -> DataFrame:
        return materialize(trainers[variant.params.shard_rows](variant))

    return map_concurrently(vectors.rows.sparkSession, train, variants)


def _make_trainer(
    vectors: Series, num_features: int, shard_rows: int
) -> Callable[[TrainingVariant], DataFrame]:
    is_long = F.col("fit_rows") > shard_rows
    num_shards = F.ceil(F.col("fit_rows") / shard_rows)

    def train_short_series(variant: TrainingVariant) -> DataFrame:
        return _train_unsharded(vectors.where(~is_long), num_features, variant)

    if vectors.sizes.longest <= shard_rows:
        return train_short_series
    counts = (
        F.count_if(~is_long),
        F.count_if(is_long),
        F.sum(F.when(is_long, num_shards)),
        F.max(num_shards),
    )
    num_short, num_long, total_shards, max_shards = (
        vectors.per_series(fit_rows=F.max("fit_rows")).agg(*counts).first()
    )
    if not num_long:
        return train_short_series
    keys = list(vectors.keys)
    seed_cols = ["seed"] if "seed" in vectors.rows.columns else []
    long_df = vectors.rows.where(is_long).withColumn(
        "shard", F.pmod(F.xxhash64("seq"), num_shards)
    )
    group_cols = list(dict.fromkeys([*keys, *seed_cols, "fit_rows"]))
    shards_df = pack_shards(
        _to_single_precision(long_df), group_cols, ["seq"], num_features, total_shards
    )

    def train(variant: TrainingVariant) -> DataFrame:
        long_networks_df = _train_sharded(
            _with_seed(shards_df, variant),
            keys,
            num_features,
            variant,
            num_long,
            max_shards,
        )
        return (
            train_short_series(variant).unionByName(long_networks_df)
            if num_short
            else long_networks_df
        )

    return train


def _with_seed(df: DataFrame, variant: TrainingVariant) -> DataFrame:
    return (
        df
        if "seed" in df.columns
        else df.withColumn("seed", F.lit(variant.params.seed))
    )


def _to_single_precision(df: DataFrame) -> DataFrame:
    """Cast ``features`` to float32 to halve the shuffle size. Training uses single precision anyway."""
    return df.withColumn("features", F.col("features").cast("array<float>"))


def _train_unsharded(
    vectors: Series, num_features: int, variant: TrainingVariant
) -> DataFrame:
    keys = list(vectors.keys)

    def train_series(table: pa.Table) -> pa.Table:
        matrix = as_matrix(table.sort_by("seq")["features"], num_features).take(
            variant.inputs, axis=1
        )
        network = train_one_shard(matrix, variant.params, table["seed"][0].as_py())
        network_arrays = {
            name: pa.array([values]) for name, values in network.to_lists().items()
        }
        return pa.table({**{key: table[key][:1] for key in keys}, **network_arrays})

    seeded_df = _with_seed(vectors.rows, variant)
    input_df = _to_single_precision(seeded_df).select(
        *dict.fromkeys([*keys, "seed", "seq"]), "features"
    )
    schema = StructType(
        [*vectors.rows.select(keys).schema, *StructType.fromDDL(NETWORK_COLUMNS)]
    )
    return (
        input_df.repartition(vectors.sizes.tasks(), *keys)
        .groupBy(keys)
        .applyInArrow(train_series, schema)
    )


def _train_sharded(
    shards_df: DataFrame,
    keys: list[str],
    num_features: int,
    variant: TrainingVariant,
    num_series: int,
    max_shards: int,
) -> DataFrame:
    params = variant.params
    layer_sizes = variant.params.layer_sizes(len(variant.inputs))
    total_state_bytes = (
        num_series * Network.random(layer_sizes, params.seed).untrained_state().nbytes
    )
    input_df = shards_df.withColumn("vector", F.lit(None).cast("array<double>"))
    for start_epoch in range(0, params.epochs, EPOCHS_BETWEEN_AVERAGES):
        updates_df = input_df.select(
            *keys,
            "shard",
            _weighted_shard_update(num_features, variant, start_epoch).alias("vector"),
        )
        averaged_df = materialize(sum_vectors(updates_df, keys, max_shards))
        if can_broadcast(shards_df.sparkSession, total_state_bytes):
            input_df = shards_df.join(F.broadcast(averaged_df), keys)
        else:
            states_df = shards_df.select(*keys, "shard").join(
                averaged_df.hint("merge"), keys
            )
            input_df = partitioned_merge_join(
                shards_df, states_df, [*keys, "shard"], shards_df.rdd.getNumPartitions()
            )
    return averaged_df.select(*keys, *_unflatten_weights(layer_sizes))


def _weighted_shard_update(
    num_features: int, variant: TrainingVariant, start_epoch: int
) -> Column:
    """Return a shard's state after one training round, weighted by its fraction of the series' fit rows."""
    params = variant.params
    layer_sizes = variant.params.layer_sizes(len(variant.inputs))
    epochs = range(
        start_epoch, min(start_epoch + EPOCHS_BETWEEN_AVERAGES, params.epochs)
    )

    def train_shard(shard: pa.StructScalar) -> np.ndarray:
        seed = shard["seed"].as_py()
        vector = shard["vector"]
        matrix = unpack_shard(shard["matrix"], num_features, np.float32).take(
            variant.inputs, axis=1
        )
        state = (
            vector.values.to_numpy()
            if vector.is_valid
            else Network.random(layer_sizes, seed).untrained_state()
        )
        shuffle_seed = [seed, shard["shard"].as_py()]
        state = train_epochs(
            layer_sizes,
            state,
            matrix,
            epochs,
            params.batch_size,
            params.learning_rate,
            shuffle_seed,
        )
        return state * (len(matrix) / shard["fit_rows"].as_py())

    @F.arrow_udf("array<double>")
    def train_shards(shards: pa.Array) -> pa.Array:
        return pa.array(
            [train_shard(shard) for shard in shards], pa.list_(pa.float64())
        )

    return train_shards(F.struct("seed", "shard", "fit_rows", "matrix", "vector"))


def _unflatten_weights(layer_sizes: tuple[int, ...]) -> list[Column]:
    """Extract ``weights`` and ``biases`` from a flat ``vector`` column that starts with ``Network.values``."""

    def slice_matrix(offset: int, fan_in: int, fan_out: int) -> Column:
        row_indices = F.sequence(F.lit(0), F.lit(fan_in - 1))
        return F.transform(
            row_indices, lambda i: F.slice("vector", offset + i * fan_out, fan_out)
        )

    weights, biases, offset = [], [], 1
    for fan_in, fan_out in pairwise(layer_sizes):
        weights.append(slice_matrix(offset, fan_in, fan_out))
        biases.append(F.slice("vector", offset + fan_in * fan_out, fan_out))
        offset += (fan_in + 1) * fan_out
    return [F.array(*weights).alias("weights"), F.array(*biases).alias("biases")]
