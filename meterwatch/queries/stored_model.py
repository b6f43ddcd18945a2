"""Batch inference on the fleet with stored autoencoders, without training."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions.clock import timestamp_ntz_lit
from meterwatch.functions.network import Network
from meterwatch.operators.events import group_events
from meterwatch.operators.features import feature_rows, screened_feature_rows
from meterwatch.operators.series import Series
from meterwatch.operators.training import VALIDATION
from meterwatch.operators.zscore import zscore_step
from meterwatch.parameters import TrainingParams
from meterwatch.plans import stored_model
from meterwatch.plans.autoencoders import prepare_training_vectors
from meterwatch.plans.configured import ConfiguredFleet
from meterwatch.queries.features import FEATURES
from meterwatch.sources.feed import READING_KEY_COLUMNS, read_fleet
from meterwatch.sources.models import iter_models, load_latest_model
from meterwatch.sources.tables import read_table
from meterwatch.storage.workspace import output_folder

# Exclusive cutoff for the readings used to train and calibrate models.
HISTORY_END = datetime(2025, 11, 3)


def reconstruction_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each reading's reconstruction error using the latest stored autoencoder."""
    return _compute_errors(spark, tables).rows.select(
        *READING_KEY_COLUMNS, F.col("kw").alias("value"), "is_train", "ae_error"
    )


def error_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Write each meter's alarm threshold: the 95th percentile of reconstruction error on its normal readings."""
    thresholds = stored_model.summarise_thresholds(
        stored_model.calibrate_alarms(_compute_errors(spark, tables))
    )
    return output_folder(spark, "thresholds").write_table(thresholds)


def approx_error_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each meter's alarm threshold at the 90th, 95th and 99th percentiles without sorting its errors."""
    return stored_model.approximate_thresholds(
        _compute_errors(spark, tables), percentiles=(90, 95, 99)
    )


def configured_hybrid_points(spark: SparkSession, tables: str) -> DataFrame:
    """Run both detectors with per-meter settings and combine mode. Write meters with invalid settings to a report."""
    network = _load_latest_network(spark, tables)
    settings_history = read_table(spark, tables, "detector_settings")
    fleet = ConfiguredFleet.of(
        read_fleet(spark, tables), settings_history, with_autoencoder=True
    )
    output_folder(spark, "rejected-settings").write_table(fleet.rejected)
    detection_columns = ("robust_z", "z_anom", "ae_error", "ae_anom", "is_anom")
    return fleet.hybrid_points(network).rows.select(
        *READING_KEY_COLUMNS, F.col("kw").alias("value"), *detection_columns
    )


def stored_model_hybrid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect events by combining the z-score and stored autoencoder flags in both OR and AND modes."""
    return stored_model.events_by_combine_mode(
        stored_model.calibrate_alarms(_compute_errors(spark, tables))
    )


def stored_model_autoencoder_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect events using only the stored autoencoder, calibrated on all of each meter's readings."""
    return group_events(
        _unscreened_points(spark, tables, calibrate_on=F.lit(True)), "ae_anom"
    )


def error_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute each autoencoder alarm to the feature with the largest reconstruction error."""
    network = _load_latest_network(spark, tables)
    vectors = stored_model.scaled_vectors(_screened_features(spark, tables), FEATURES)
    alarms = stored_model.explain_alarms(vectors, network, FEATURES)
    return alarms.select(*READING_KEY_COLUMNS, "ae_error", "top_feature", "top_share")


def detector_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-meter agreement between the z-score and the stored autoencoder to help choose a combine mode."""
    return stored_model.compute_detector_agreement(
        stored_model.calibrate_alarms(_compute_errors(spark, tables))
    )


def compare_stored_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compute every stored autoencoder's validation loss per meter and flag each meter's best model."""
    vectors, _ = prepare_training_vectors(
        _screened_features(spark, tables), FEATURES, TrainingParams.validation_share
    )
    models = iter_models(read_table(spark, tables, "stored_models"), len(FEATURES))
    return stored_model.compare_models(
        vectors.where(F.col("role") == VALIDATION), models
    )


def weekly_model_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each meter's weekly alarm rate against its historical threshold. Expect 0.05 without drift."""
    is_history = F.col("ts") < timestamp_ntz_lit(HISTORY_END)
    return stored_model.weekly_drift(
        _unscreened_points(spark, tables, calibrate_on=is_history)
    )


def _load_latest_network(spark: SparkSession, tables: str) -> Network:
    return load_latest_model(
        read_table(spark, tables, "stored_models"), len(FEATURES)
    ).network


def _screened_features(spark: SparkSession, tables: str) -> Series:
    return screened_feature_rows(read_fleet(spark, tables), zscore_step())


def _compute_errors(spark: SparkSession, tables: str) -> Series:
    network = _load_latest_network(spark, tables)
    return stored_model.with_errors(
        stored_model.scaled_vectors(_screened_features(spark, tables), FEATURES),
        network,
    )


def _unscreened_points(
    spark: SparkSession, tables: str, calibrate_on: Column
) -> Series:
    network = _load_latest_network(spark, tables)
    features = feature_rows(read_fleet(spark, tables)).with_columns(
        is_train=calibrate_on
    )
    return stored_model.calibrate_alarms(
        stored_model.with_errors(
            stored_model.scaled_vectors(features, FEATURES), network
        )
    )
