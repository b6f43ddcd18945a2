"""The autoencoder's inputs: features, the training split, scalers and standardised vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.operators.features import (
    feature_rows,
    has_features,
    screened_feature_rows,
)
from meterwatch.operators.scaling import fit_scalers, explode_scalers
from meterwatch.operators.training import with_roles
from meterwatch.operators.zscore import score_readings, zscore_step
from meterwatch.parameters import FeatureParams, TrainingParams
from meterwatch.plans.stored_model import scaled_vectors
from meterwatch.sources.feed import READING_KEY_COLUMNS, read_fleet
from meterwatch.storage.workspace import output_folder

FEATURES = FeatureParams().names


def demand_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 13 lag, rolling and calendar features for every reading with a full day of history."""
    features = feature_rows(read_fleet(spark, tables)).rows
    return output_folder(spark, "features").write_table(
        features.select(*READING_KEY_COLUMNS, *FEATURES)
    )


def training_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each feature row to the hybrid model's training or validation set, or exclude it as anomalous."""
    points = score_readings(read_fleet(spark, tables)).where(
        has_features(FeatureParams())
    )
    labelled = points.keep(
        "reading_id", "ts", "robust_z", (~F.col("is_anom")).alias("is_train")
    ).materialize()
    return with_roles(labelled, TrainingParams.validation_share).rows.select(
        *READING_KEY_COLUMNS, "robust_z", "role"
    )


def scaler_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Write each meter's mean and scale per feature, fitted on readings not flagged by the z-score."""
    training = screened_feature_rows(read_fleet(spark, tables), zscore_step()).where(
        "is_train"
    )
    scalers = explode_scalers(fit_scalers(training, FEATURES), training.keys, FEATURES)
    return output_folder(spark, "scalers").write_table(scalers)


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return feature vectors standardised with scalers fitted on each meter's non-anomalous readings."""
    features = screened_feature_rows(read_fleet(spark, tables), zscore_step())
    return scaled_vectors(features, FEATURES).rows.select(
        *READING_KEY_COLUMNS, "is_train", "features"
    )
