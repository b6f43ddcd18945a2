"""Scoring with a pretrained autoencoder. Only the scalers and thresholds are fitted here."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.clock import week_start
from meterwatch.functions.network import Network
from meterwatch.operators.cadence import filter_with_cadence
from meterwatch.operators.events import assign_event_ids, summarise_events
from meterwatch.operators.features import materialize_features
from meterwatch.operators.scaling import fit_scalers, standardise
from meterwatch.operators.scoring import (
    combined_flag,
    fit_thresholds,
    reconstruction_error,
    reconstruction_errors,
    squared_differences,
    with_alarms,
)
from meterwatch.operators.series import Series
from meterwatch.parameters import TrainingParams
from meterwatch.plans.detectors import COMBINE_MODES
from meterwatch.sources.models import StoredModel
from meterwatch.storage.workspace import materialize

# Floating-point tolerance for error comparisons, so a row at the threshold is flagged consistently across machines.
TIE_TOLERANCE = 1e-9

# Limits the relative rank error of approximate thresholds to 1/5000.
SKETCH_ACCURACY = 5000

MODELS_PER_PASS = 16


def scaled_vectors(features: Series, feature_names: Sequence[str]) -> Series:
    """Return feature vectors standardised with scalers fitted on each series' ``is_train`` rows."""
    features = materialize_features(features)
    return standardise(
        features, fit_scalers(features.where("is_train"), feature_names), feature_names
    )


def with_errors(vectors: Series, network: Network) -> Series:
    """Add the reconstruction error from ``network`` as ``ae_error`` and drop ``features``."""
    return vectors.with_columns(ae_error=reconstruction_error(network)).drop("features")


def calibrate_alarms(
    errors: Series, percentile: float | Column = TrainingParams.percentile
) -> Series:
    """Add a per-series ``threshold`` fitted on the ``is_train`` rows, and the resulting ``ae_anom`` flag."""
    errors = errors.materialize()
    return with_alarms(errors, fit_thresholds(errors, percentile), TIE_TOLERANCE)


def summarise_thresholds(points: Series) -> DataFrame:
    """Return each series' threshold and its counts of flagged training and excluded rows."""
    is_train = F.col("is_train")
    ae_anom = F.col("ae_anom")
    return points.per_series(
        training_rows=F.count_if(is_train),
        threshold=F.max("threshold"),
        flagged_training=F.count_if(ae_anom & is_train),
        flagged_excluded=F.count_if(ae_anom & ~is_train),
    )


def approximate_thresholds(errors: Series, percentiles: Sequence[int]) -> DataFrame:
    """Estimate a threshold per series and percentile from a single sketch of its ``is_train`` errors, avoiding a sort."""
    approx_thresholds = errors.where("is_train").per_series(
        training_rows=F.count("*"),
        threshold=F.percentile_approx(
            "ae_error",
            [percentile / 100 for percentile in percentiles],
            SKETCH_ACCURACY,
        ),
    )
    threshold_pairs = F.arrays_zip(
        F.array(*map(F.lit, percentiles)).alias("ae_percentile"), "threshold"
    )
    exploded = approx_thresholds.select(
        *errors.keys, "training_rows", F.inline(threshold_pairs)
    )
    return exploded.select(*errors.keys, "ae_percentile", "training_rows", "threshold")


def events_by_combine_mode(points: Series) -> DataFrame:
    """Group points into events for each mode of combining ``z_anom`` and ``ae_anom``."""
    candidates = filter_with_cadence(points, combined_flag(F.lit(False))).fan_out(
        "combine_mode", COMBINE_MODES
    )
    events = summarise_events(
        assign_event_ids(
            candidates.where(combined_flag(F.col("combine_mode") == "and"))
        )
    )
    return events.select("combine_mode", *events.drop("combine_mode").columns)


def compute_detector_agreement(points: Series) -> DataFrame:
    """Return per-series detector agreement counts and ``overlap``, the Jaccard index of the two sets of flagged rows."""
    z_anom = F.col("z_anom")
    ae_anom = F.col("ae_anom")
    return points.per_series(
        both_flag=F.count_if(z_anom & ae_anom),
        z_only=F.count_if(z_anom & ~ae_anom),
        ae_only=F.count_if(~z_anom & ae_anom),
        neither=F.count_if(~z_anom & ~ae_anom),
        overlap=F.try_divide(
            F.count_if(z_anom & ae_anom), F.count_if(z_anom | ae_anom)
        ),
    )


def explain_alarms(
    vectors: Series, network: Network, feature_names: Sequence[str]
) -> DataFrame:
    """Return flagged rows with the largest contributor to their error (``top_feature``) and its share (``top_share``)."""
    alarms = calibrate_alarms(
        vectors.with_columns(ae_error=reconstruction_error(network))
    ).where("ae_anom")
    max_error = F.array_max("parts")
    return alarms.rows.withColumn("parts", squared_differences(network)).withColumns(
        {
            "top_feature": F.element_at(
                F.array(*map(F.lit, feature_names)),
                F.array_position("parts", max_error).cast("int"),
            ),
            "top_share": F.try_divide(
                max_error, F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)
            ),
        }
    )


def compare_models(vectors: Series, models: Iterable[StoredModel]) -> DataFrame:
    """Compute the mean error per series and model. Mark the lowest as ``is_best``, breaking ties by newest model."""
    models, batch_results = iter(models), []
    while batch := list(islice(models, MODELS_PER_PASS)):
        errors = vectors.with_columns(
            errors=reconstruction_errors([model.network for model in batch])
        )
        losses = errors.per_series(
            validation_rows=F.count("*"),
            model_id=F.lit([model.model_id for model in batch]).cast("array<bigint>"),
            validation_loss=F.array(
                *(F.avg(F.col("errors")[index]) for index in range(len(batch)))
            ),
        )
        loss_by_model = F.inline(F.arrays_zip("model_id", "validation_loss"))
        batch_results.append(
            materialize(losses).select(*vectors.keys, "validation_rows", loss_by_model)
        )
    if not batch_results:
        raise ValueError("the model table is empty")
    rank_window = Window.partitionBy(*vectors.keys).orderBy(
        "validation_loss", F.desc("model_id")
    )
    losses = reduce(DataFrame.unionByName, batch_results).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )
    return losses.select(
        *vectors.keys, "model_id", "validation_rows", "validation_loss", "is_best"
    )


def weekly_drift(points: Series) -> DataFrame:
    """Return the threshold, mean error and flagged share per series and week, excluding calibration (``is_train``) rows."""
    holdout = points.rows.where(~F.col("is_train"))
    return holdout.groupBy(
        *points.keys, week_start(F.col("ts")).alias("week_start")
    ).agg(
        F.count("*").alias("scored_rows"),
        F.max("threshold").alias("threshold"),
        F.avg("ae_error").alias("mean_error"),
        F.avg(F.col("ae_anom").cast("int")).alias("flagged_share"),
    )
