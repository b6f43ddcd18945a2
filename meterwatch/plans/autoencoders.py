"""Fit a scaler, network and threshold for each series, and score readings with the fitted models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import call

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from meterwatch.operators.features import (
    feature_matrix,
    feature_rows,
    materialize_features,
    training_rows,
)
from meterwatch.operators.ordering import unbounded_window
from meterwatch.operators.percentiles import local_percentile
from meterwatch.operators.readings import Readings, RollingStep
from meterwatch.operators.scaling import (
    SCALER_COLUMNS,
    fit_scalers,
    fit_local_scaler,
    standardise,
)
from meterwatch.operators.scoring import (
    as_vectors,
    fit_thresholds,
    deserialize_networks,
    meets_threshold,
    with_alarms,
    with_multi_model_alarms,
    with_multi_model_errors,
    with_per_series_errors,
)
from meterwatch.operators.series import Series
from meterwatch.operators.short_series import ShortSeries
from meterwatch.operators.training import (
    FIT,
    NETWORK_COLUMNS,
    VALIDATION,
    TrainingVariant,
    fit_validation_indices,
    train_networks,
    train_one_shard,
    train_variants,
    with_roles,
)
from meterwatch.parameters import FeatureParams, TrainingParams
from meterwatch.session import map_concurrently
from meterwatch.storage.workspace import materialize

MODEL_COLUMNS = (
    f"{NETWORK_COLUMNS}, fit_rows bigint, validation_rows bigint, fit_loss double, validation_loss double, "
    f"threshold double, {SCALER_COLUMNS}"
)
ALARM_COLUMNS = "ae_error double, ae_anom boolean"
FITTED_COLUMNS = f"{ALARM_COLUMNS}, model struct<{MODEL_COLUMNS}>"

PointsAndModel = tuple[pa.Table, pa.StructArray]


@dataclass(frozen=True)
class FitResult:
    """Scored ``points`` with ``ae_error`` and ``ae_anom``, and ``models`` with one ``MODEL_COLUMNS`` row per series."""

    points: Series
    models: DataFrame


def prepare_training_vectors(
    features: Series, feature_cols: Sequence[str], validation_share: float
) -> tuple[Series, DataFrame]:
    """Return standardised feature vectors with a ``role`` column, and the scalers fitted on the ``is_train`` rows."""
    features = materialize_features(features)
    steps = [
        partial(fit_scalers, features.where("is_train"), feature_cols),
        partial(with_roles, features, validation_share),
    ]
    scalers_df, features_with_roles = map_concurrently(
        features.rows.sparkSession, call, steps
    )
    return standardise(features_with_roles, scalers_df, feature_cols), scalers_df


def fit_autoencoders(
    readings: Readings,
    features: FeatureParams = FeatureParams(),
    params: TrainingParams = TrainingParams(),
    screen: RollingStep | None = None,
) -> FitResult:
    """Fit one model per series, excluding rows flagged by the z-score ``screen``, then score all feature rows.

    Validation rows are used to fit the scaler and threshold, but not the weights. A series with no fit rows produces
    no model and no points. A series that fits in one block and one shard is processed in a single pass; longer series
    run the same steps distributed across the cluster. A key column named ``seed`` overrides ``params.seed``.
    """
    readings = readings.counted()
    short_readings, long_readings = readings.split_by_length(params.shard_rows)
    if long_readings is None and readings.sizes.total_rows <= readings.sizes.block_rows:
        return _fit_in_one_pass(
            training_rows(short_readings, features, screen), features.names, params
        )
    fit_short = partial(
        _fit_short_series, ShortSeries.of(short_readings, features, screen), params
    )
    if long_readings is None:
        return fit_short()
    fit_long = partial(
        _fit_in_stages,
        training_rows(long_readings, features, screen),
        features.names,
        params,
    )
    short_result, long_result = map_concurrently(
        readings.rows.sparkSession, call, [fit_short, fit_long]
    )
    points = Series(
        short_result.points.rows.unionByName(long_result.points.rows), readings.sizes
    )
    return FitResult(points, short_result.models.unionByName(long_result.models))


def _fit_in_one_pass(
    features: Series, feature_cols: Sequence[str], params: TrainingParams
) -> FitResult:
    fit = _make_series_fitter(features.keys, params)
    derived_cols = [name for name in feature_cols if name != "kw"]

    def fit_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("seq")
        result = fit(
            table.drop_columns(derived_cols),
            np.column_stack([table[name].to_numpy() for name in feature_cols]),
        )
        if result is None:
            return pa.table({})
        points, model = result
        return points.append_column(
            "model",
            pa.concat_arrays([model, pa.nulls(points.num_rows - 1, model.type)]),
        )

    grouped = features.rows.repartition(features.sizes.tasks(), *features.keys).groupBy(
        *features.keys
    )
    schema = StructType(
        [*features.rows.drop(*derived_cols).schema, *StructType.fromDDL(FITTED_COLUMNS)]
    )
    return _materialize_fit_result(
        features.with_rows(grouped.applyInArrow(fit_series, schema))
    )


def _fit_short_series(short_series: ShortSeries, params: TrainingParams) -> FitResult:
    """Fit each series and store its model and points in one row, to reduce per-row Arrow and checkpoint overhead."""
    keys = list(short_series.series.keys)
    features = short_series.features
    scored_schema = short_series.schema_with(ALARM_COLUMNS)
    fit = _make_series_fitter(keys, params)

    def fit_series(table: pa.Table, block: pa.Table) -> pa.Table:
        result = fit(table.drop_columns(keys), feature_matrix(block, features))
        if result is None:
            return pa.table({})
        points, model = result
        points_array = pa.ListArray.from_arrays(
            [0, points.num_rows], points.to_struct_array().combine_chunks()
        )
        return (
            table.select(keys)[:1]
            .append_column("model", model)
            .append_column("points", points_array)
        )

    point_type = StructType(
        [
            StructField(field.name, field.dataType)
            for field in scored_schema
            if field.name not in keys
        ]
    )
    schema = StructType([scored_schema[key] for key in keys]).add(
        "model", StructType.fromDDL(MODEL_COLUMNS)
    )
    fitted_df = materialize(
        short_series.apply(fit_series, schema.add("points", ArrayType(point_type)))
    )
    points_df = fitted_df.select(*keys, F.inline("points")).select(scored_schema.names)
    return FitResult(
        short_series.series.with_rows(points_df), fitted_df.select(*keys, "model.*")
    )


def _materialize_fit_result(scored: Series) -> FitResult:
    """Materialize ``scored`` once and split it into points and models. Each series' first row holds its model."""
    materialized = scored.materialize()
    return FitResult(
        materialized.drop("model"),
        materialized.rows.dropna(subset="model").select(*materialized.keys, "model.*"),
    )


def _make_series_fitter(
    keys: Sequence[str], params: TrainingParams
) -> Callable[[pa.Table, np.ndarray], PointsAndModel | None]:
    """Build a function that fits one series from its sorted rows and unscaled features.

    The function returns the rows with ``ALARM_COLUMNS`` added and the model, or None if there are no fit rows.
    """
    model_type = to_arrow_type(StructType.fromDDL(MODEL_COLUMNS))

    def fit(table: pa.Table, raw_features: np.ndarray) -> PointsAndModel | None:
        indices_by_role = dict(
            zip(
                (FIT, VALIDATION),
                fit_validation_indices(table, params.validation_share),
            )
        )
        if not len(indices_by_role[FIT]):
            return None
        train_indices = np.concatenate(list(indices_by_role.values()))
        mean, scale = fit_local_scaler(raw_features[train_indices])
        vectors = (raw_features - mean) / scale
        seed = table["seed"][0].as_py() if "seed" in keys else params.seed
        network = train_one_shard(vectors[indices_by_role[FIT]], params, seed)
        errors = network.errors(vectors)
        threshold = local_percentile(errors[train_indices], params.percentile)
        model = dict(
            network.to_lists(),
            threshold=threshold,
            training_rows=len(train_indices),
            mean=mean,
            scale=scale,
        )
        for role, indices in indices_by_role.items():
            model |= {
                f"{role}_rows": len(indices),
                f"{role}_loss": errors[indices].mean() if len(indices) else None,
            }
        scored = table.append_column("ae_error", pa.array(errors))
        return scored.append_column("ae_anom", pa.array(errors >= threshold)), pa.array(
            [model], model_type
        )

    return fit


def _fit_in_stages(
    features: Series, feature_cols: Sequence[str], params: TrainingParams
) -> FitResult:
    vectors, scalers_df = prepare_training_vectors(
        features, feature_cols, params.validation_share
    )
    models_df = networks_df = train_networks(
        vectors.where(F.col("role") == FIT), len(feature_cols), params
    )
    errors = with_per_series_errors(vectors.drop("fit_rows"), networks_df).materialize()
    thresholds_df = fit_thresholds(errors, params.percentile)
    for stats_df in (_compute_losses(errors), thresholds_df, scalers_df):
        models_df = models_df.join(stats_df.hint("merge"), list(features.keys))
    return FitResult(
        with_alarms(errors, thresholds_df).drop("role", "threshold"), models_df
    )


def _compute_losses(points: Series) -> DataFrame:
    roles = (FIT, VALIDATION)
    errors = {role: F.when(F.col("role") == role, F.col("ae_error")) for role in roles}
    block_stats_df = points.rows.groupBy(points.block_keys).agg(
        *(F.count(errors[role]).alias(f"{role}_rows") for role in roles),
        *(F.sum(errors[role]).alias(f"{role}_sum") for role in roles),
    )
    # Sum in block order to keep floating-point results deterministic across runs.
    window = unbounded_window(Window.partitionBy(*points.keys).orderBy("block"))
    counts = {role: F.sum(f"{role}_rows").over(window) for role in roles}
    return block_stats_df.select(
        *points.keys,
        *(counts[role].alias(f"{role}_rows") for role in roles),
        *(
            F.try_divide(F.sum(f"{role}_sum").over(window), counts[role]).alias(
                f"{role}_loss"
            )
            for role in roles
        ),
    ).distinct()


def apply_models(
    features: Series, models_df: DataFrame, feature_cols: Sequence[str]
) -> Series:
    """Score materialized feature rows with models prefiltered by ``matching``. Series without a model are dropped."""
    return with_alarms(
        with_per_series_errors(
            standardise(features, models_df, feature_cols), models_df
        ).materialize(),
        models_df,
    )


def score_with_models(
    readings: Readings, models_df: DataFrame, features: FeatureParams = FeatureParams()
) -> DataFrame:
    """Score ``readings`` as ``apply_models`` does, materializing features only for long series."""

    def score_series(table: pa.Table, block: pa.Table, model: pa.Table) -> pa.Table:
        if not model.num_rows:
            return pa.table({})
        (network,), threshold = (
            deserialize_networks(model),
            model["threshold"][0].as_py(),
        )
        mean, scale = (model[name][0].values.to_numpy() for name in ("mean", "scale"))
        errors = network.errors((feature_matrix(block, features) - mean) / scale)
        table = table.append_column("ae_error", pa.array(errors))
        table = table.append_column("threshold", pa.repeat(threshold, len(errors)))
        return table.append_column(
            "ae_anom", pa.array(meets_threshold(errors, threshold))
        )

    short_readings, long_readings = readings.split_by_length()
    short_series = ShortSeries.of(short_readings, features)
    schema = short_series.schema_with(
        "ae_error double, threshold double, ae_anom boolean"
    )
    points_df = short_series.apply(score_series, schema, models_df).drop("is_train")
    if long_readings is None:
        return points_df
    long_features = materialize_features(feature_rows(long_readings, features))
    return points_df.unionByName(
        apply_models(
            long_features, long_features.matching(models_df), features.names
        ).rows
    )


def find_series_without_model(
    df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``df`` that have no model."""
    return (
        df.select(*keys)
        .distinct()
        .join(models_df.select(*keys).hint("merge"), list(keys), "left_anti")
    )


def vote_by_seed(
    readings: Readings,
    seeds: Sequence[int],
    features: FeatureParams = FeatureParams(),
    params: TrainingParams = TrainingParams(),
) -> DataFrame:
    """Train once per seed and add ``ae_errors`` (in seed order), ``votes`` and a majority-vote ``is_anom`` to each row.

    Features and scalers are shared across seeds, so readings are not replicated.
    """
    short_readings, long_readings = readings.split_by_length(params.shard_rows)
    votes_df = _vote_in_one_pass(
        ShortSeries.of(short_readings, features), seeds, params
    )
    if long_readings is not None:
        votes_df = votes_df.unionByName(
            _vote_in_stages(
                training_rows(long_readings, features), features.names, seeds, params
            )
        )
    return votes_df.withColumn("is_anom", 2 * F.col("votes") > len(seeds))


def _vote_in_one_pass(
    short_series: ShortSeries, seeds: Sequence[int], params: TrainingParams
) -> DataFrame:
    features = short_series.features

    def compute_votes(table: pa.Table, block: pa.Table) -> pa.Table:
        fit_indices, _ = fit_validation_indices(table, params.validation_share)
        if not len(fit_indices):
            return pa.table({})
        raw_features = feature_matrix(block, features)
        mean, scale = fit_local_scaler(raw_features)
        vectors = (raw_features - mean) / scale
        errors_by_seed = [
            train_one_shard(vectors[fit_indices], params, seed).errors(vectors)
            for seed in seeds
        ]
        votes = np.sum(
            [
                errors >= local_percentile(errors, params.percentile)
                for errors in errors_by_seed
            ],
            axis=0,
            dtype=np.int32,
        )
        scored = table.append_column(
            "ae_errors", as_vectors(np.column_stack(errors_by_seed))
        )
        return scored.append_column("votes", pa.array(votes))

    return materialize(
        short_series.apply(
            compute_votes,
            short_series.schema_with("ae_errors array<double>, votes int"),
        )
    )


def _vote_in_stages(
    features: Series,
    feature_cols: Sequence[str],
    seeds: Sequence[int],
    params: TrainingParams,
) -> DataFrame:
    vectors, _ = prepare_training_vectors(
        features, feature_cols, params.validation_share
    )
    variants = [
        TrainingVariant(list(range(len(feature_cols))), replace(params, seed=seed))
        for seed in seeds
    ]
    network_dfs = train_variants(
        vectors.where(F.col("role") == FIT), len(feature_cols), variants
    )
    input_indices = [variant.inputs for variant in variants]
    errors = with_multi_model_errors(
        vectors.drop("fit_rows", "role"), len(feature_cols), network_dfs, input_indices
    ).materialize()
    points_df = with_multi_model_alarms(errors, [params.percentile] * len(seeds)).rows
    return points_df.withColumn(
        "votes", F.size(F.array_remove("ae_anoms", False))
    ).drop("ae_anoms")
