"""Fleet-wide z-score detection, detector variants and parameter sensitivity analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.operators.clock_window import score_by_time_window
from meterwatch.operators.events import group_events
from meterwatch.operators.readings import compute_rolling_columns
from meterwatch.operators.runs import point_anomaly_runs
from meterwatch.operators.zscore import (
    SCORE_COLUMNS,
    approximate_zscore_step,
    score_readings,
)
from meterwatch.parameters import ZScoreParams
from meterwatch.plans.configured import ConfiguredFleet
from meterwatch.plans.detectors import ZScoreDetector
from meterwatch.plans.peeling import remove_anomalies_iteratively
from meterwatch.reports.sensitivity import (
    alarms_by_rule,
    alarms_by_window,
    recall_by_fault_size,
)
from meterwatch.sources.feed import READING_KEY_COLUMNS, read_fleet
from meterwatch.sources.tables import as_readings, read_table
from meterwatch.storage.workspace import output_folder


def zscore_points(spark: SparkSession, tables: str) -> DataFrame:
    """Write every reading with its rolling median, median absolute deviation (MAD), robust z-score and flags."""
    points = score_readings(read_fleet(spark, tables)).rows.withColumn(
        "value", F.col("kw")
    )
    return output_folder(spark, "points").write_table(
        points.select(*READING_KEY_COLUMNS, "kw", "value", *SCORE_COLUMNS)
    )


def zscore_events(spark: SparkSession, tables: str) -> DataFrame:
    """Write each meter's anomaly events with their time range, duration and severity."""
    return output_folder(spark, "events").write_table(
        ZScoreDetector().detect(read_fleet(spark, tables)).event_table()
    )


def flag_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Split each series into normal and flagged runs, including short spikes that the persistence rule suppresses."""
    return point_anomaly_runs(read_fleet(spark, tables))


def bridged_events(spark: SparkSession, tables: str) -> DataFrame:
    """Group anomalies into events across gaps of up to an hour, so that an intermittent fault counts once."""
    return group_events(
        score_readings(read_fleet(spark, tables)),
        freq_minutes=15.0,
        max_gap_minutes=60.0,
    )


def configured_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect events using each meter's current settings. Write meters with invalid settings to a report."""
    settings_history = read_table(spark, tables, "detector_settings")
    fleet = ConfiguredFleet.of(
        read_fleet(spark, tables), settings_history, with_autoencoder=False
    )
    output_folder(spark, "rejected-settings").write_table(fleet.rejected)
    return fleet.events()


def irregular_series_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect bursts of anomalous values per event type in an irregular event log rather than a meter feed."""
    event_log = as_readings(
        read_table(spark, tables, "events"),
        {"series_id": "event_type"},
        "ts",
        "value",
        ["event_id"],
    )
    return (
        ZScoreDetector(ZScoreParams(window_rows=96, z_thresh=3.0, min_consecutive=2))
        .detect(event_log)
        .event_table()
    )


def seven_day_zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Score over a seven-day time window, so every meter uses a week of history regardless of cadence or gaps."""
    return _select_score_columns(
        score_by_time_window(read_fleet(spark, tables), timedelta(days=7))
    )


def approx_zscore_points(spark: SparkSession, tables: str) -> DataFrame:
    """Score readings using cheaper, approximate rolling medians with up to 2.5% rank error."""
    return _select_score_columns(
        compute_rolling_columns(
            read_fleet(spark, tables), approximate_zscore_step()
        ).rows
    )


def peel_masked_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Find anomalies masked by earlier or longer faults by removing detections and rescoring, for up to 5 passes."""
    anomalies = remove_anomalies_iteratively(read_fleet(spark, tables), most_passes=5)
    return anomalies.select(
        *READING_KEY_COLUMNS, F.col("kw").alias("value"), "found_round", "robust_z"
    )


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count fleet-wide alarms for every combination of five thresholds and five minimum run lengths."""
    points = score_readings(read_fleet(spark, tables))
    return alarms_by_rule(
        points, thresholds=(3, 4, 5, 6, 8), run_lengths=(1, 2, 3, 4, 6)
    )


def window_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare baseline windows of one day, one week and four weeks of 15-minute readings for each meter."""
    return alarms_by_window(read_fleet(spark, tables), windows=(96, 672, 2688))


def injected_fault_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-meter recall for injected drops and surges by magnitude. Level 100 is the unmodified control."""
    return recall_by_fault_size(
        read_fleet(spark, tables), levels=(10, 50, 100, 150, 200)
    )


def _select_score_columns(points: DataFrame) -> DataFrame:
    return points.select(
        *READING_KEY_COLUMNS,
        F.col("kw").alias("value"),
        "median",
        "mad",
        "robust_z",
        "is_anom",
    )
