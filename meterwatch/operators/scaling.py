"""Standardise features using per-series means and standard deviations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.cells import is_finite
from meterwatch.functions.rolling import MAX_SAFE_TO_SQUARE, get_scale_factors
from meterwatch.operators.ordering import unbounded_window
from meterwatch.operators.series import Series
from meterwatch.storage.workspace import materialize

# Features with a standard deviation below this are treated as constant: centred but not scaled.
MIN_STDDEV = 1e-9
SCALER_COLUMNS = "training_rows bigint, mean array<double>, scale array<double>"


def fit_local_scaler(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same ``mean`` and ``scale`` as ``fit_scalers`` for an in-memory array."""
    divisor = get_scale_factors(np.abs(vectors).max(axis=0))
    offsets = vectors / divisor - vectors[0] / divisor
    stddev = offsets.std(axis=0) * divisor
    return (vectors[0] / divisor + offsets.mean(axis=0)) * divisor, np.where(
        stddev < MIN_STDDEV, 1.0, stddev
    )


def fit_scalers(training: Series, feature_names: Sequence[str]) -> DataFrame:
    """Compute each series' ``training_rows`` and per-feature ``mean`` and ``scale`` (population standard deviation).

    The result is materialized. If squaring overflows, the moments are recomputed on values scaled by their largest
    magnitude.
    """
    block_stats = materialize(
        _block_moments(training, feature_names, [F.lit(1.0)] * len(feature_names))
    )
    if not block_stats.where(
        F.exists(F.concat("mean", "deviation"), lambda value: ~is_finite(value))
    ).isEmpty():
        divisors_df = training.per_series(
            units=F.array(
                *(_overflow_safe_divisor(F.max(F.abs(name))) for name in feature_names)
            )
        )
        divisors = [F.col("units")[i] for i in range(len(feature_names))]
        block_stats = materialize(
            _block_moments(
                training.attach(divisors_df), feature_names, divisors, "units"
            )
        )
    scalers = (
        materialize(_merge_moments(block_stats, training.keys))
        if training.is_split
        else block_stats
    )
    scale = F.transform(
        "deviation", lambda stddev: F.when(stddev < MIN_STDDEV, 1.0).otherwise(stddev)
    )
    return scalers.select(*training.keys, "training_rows", "mean", scale.alias("scale"))


def _overflow_safe_divisor(magnitude: Column) -> Column:
    return F.when(magnitude > MAX_SAFE_TO_SQUARE, magnitude).otherwise(1.0)


def _block_moments(
    training: Series,
    feature_names: Sequence[str],
    divisors: Sequence[Column],
    *extra_keys: str,
) -> DataFrame:
    means, stddevs = [], []
    for name, divisor in zip(feature_names, divisors):
        value = F.col(name) / divisor
        # Floating-point sums are inexact, so averaging a constant feature could give a different mean in each block.
        means.append(
            F.when(F.var_pop(value) == 0, F.min(name)).otherwise(F.avg(value) * divisor)
        )
        stddevs.append(F.sqrt(F.var_pop(value)) * divisor)
    return training.rows.groupBy(*training.block_keys, *extra_keys).agg(
        F.count("*").alias("training_rows"),
        F.array(*means).alias("mean"),
        F.array(*stddevs).alias("deviation"),
    )


def _merge_moments(block_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-block moments into per-series moments (Chan, Golub and LeVeque, 1983).

    Training amplifies rounding differences in a scaler, so blocks are summed in a deterministic order.
    """
    window = unbounded_window(Window.partitionBy(*keys, "feature").orderBy("block"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("training_rows") * value).over(window) / F.sum(
            "training_rows"
        ).over(window)

    moments = F.posexplode(F.arrays_zip("mean", "deviation")).alias("feature", "part")
    divisor = F.col("unit")
    origin = F.col("origin")
    pooled_mean = F.col("centre")
    mean = F.col("part.mean") / divisor
    stddev = F.col("part.deviation") / divisor
    pooled_stats = (
        block_stats.select(*keys, "block", "training_rows", moments)
        .withColumn(
            "unit",
            _overflow_safe_divisor(
                F.max(F.greatest(F.abs("part.mean"), "part.deviation")).over(window)
            ),
        )
        .withColumn("origin", F.first(mean).over(window))
        .withColumn("centre", origin + weighted_mean(mean - origin))
        .withColumns(
            {
                "mean": pooled_mean * divisor,
                "deviation": F.sqrt(
                    weighted_mean(stddev**2 + (mean - pooled_mean) ** 2)
                )
                * divisor,
            }
        )
        .groupBy(*keys, "feature", "mean", "deviation")
        .agg(F.sum("training_rows").alias("training_rows"))
    )
    sorted_features = F.sort_array(
        F.collect_list(F.struct("feature", "mean", "deviation"))
    ).alias("features")
    scalers = pooled_stats.groupBy(*keys, "training_rows").agg(sorted_features)
    return scalers.select(*keys, "training_rows", "features.mean", "features.deviation")


def standardise(
    series: Series, scalers: DataFrame, feature_names: Sequence[str]
) -> Series:
    """Assemble the feature columns into a standardised ``features`` array. Series without a scaler are dropped.

    ``scalers`` must contain only series present in the input.
    """
    joined = series.attach(scalers.select(*series.keys, "mean", "scale"))
    vector = F.array(
        *(
            F.expr(f"({name} - mean[{i}]) / scale[{i}]")
            for i, name in enumerate(feature_names)
        )
    )
    columns_to_drop = [name for name in feature_names if name != "kw"]
    return joined.with_columns(features=vector).drop("mean", "scale", *columns_to_drop)


def explode_scalers(
    scalers: DataFrame, keys: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    """Explode the scalers to one row per series and feature name."""
    features = F.arrays_zip(
        F.array(*map(F.lit, feature_names)).alias("feature"), "mean", "scale"
    )
    exploded_df = scalers.select(*keys, "training_rows", F.inline(features))
    return exploded_df.select(*keys, "feature", "training_rows", "mean", "scale")
