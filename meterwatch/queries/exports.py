"""Load, validate and score uploaded export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions.cells import MISSING_VALUE_MARKERS
from meterwatch.plans.detectors import (
    AutoencoderDetector,
    Detector,
    HybridDetector,
    ZScoreDetector,
)
from meterwatch.plans.stamped_runs import run_on_exports
from meterwatch.plans.upkeep import ExportHistory
from meterwatch.sources.exports import (
    ExportLayout,
    is_workbook,
    load_exports,
    read_exports,
)
from meterwatch.sources.tables import table_path
from meterwatch.storage.runs import Run
from meterwatch.storage.workspace import output_folder
from meterwatch.streaming.inputs import arrival_group

HISTORY_LOADS = 2

# Timestamp formats (in priority order) and missing-value markers used by the fleet's source systems.
MIXED_FORMAT_LAYOUT = ExportLayout(
    time_formats=(
        "yyyy-MM-dd HH:mm:ss",
        "yyyy-MM-dd'T'HH:mm:ss",
        "yyyy-MM-dd HH:mm",
        "yyyy-MM-dd",
        "M/d/yyyy H:mm",
        "M/d/yyyy H:mm:ss",
        "M/d/yyyy h:mm a",
        "d/M/yyyy H:mm",
    ),
    missing_marks=(*MISSING_VALUE_MARKERS, "err", "total"),
)


def zscore_export_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the z-score job on every export file, write to a timestamped run folder, and return the written events."""
    return _run_detector(spark, tables, ZScoreDetector()).read_csv("events")


def hybrid_export_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hybrid job on every export file, training one autoencoder per file, and return the written points."""
    return _run_detector(spark, tables, HybridDetector()).read_csv("points")


def autoencoder_export_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the autoencoder-only job on every export file, and return the written points."""
    return _run_detector(spark, tables, AutoencoderDetector()).read_csv("points")


def load_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all CSV exports, and write the typed readings and a list of rejected files with reasons."""
    return _load_and_write_exports(
        _read_export_files(spark, tables).where(~is_workbook())
    ).drop("format_no")


def load_workbook_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the selected sheet of each workbook export, and write the typed readings and a list of rejected files."""
    return _load_and_write_exports(
        _read_export_files(spark, tables).where(is_workbook())
    ).drop("format_no")


def load_exports_with_formats(spark: SparkSession, tables: str) -> DataFrame:
    """Parse exports from mixed source systems, and write the typed readings and a list of rejected files with reasons.

    Each file uses the first format in ``MIXED_FORMAT_LAYOUT`` that parses all of its timestamps, so day and month
    are interpreted consistently within a file.
    """
    return _load_and_write_exports(
        _read_export_files(spark, tables), MIXED_FORMAT_LAYOUT
    )


def validate_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Report each export's load status, with the reason and row number of any failure. Rejected files are quarantined."""
    files = _read_export_files(spark, tables)
    exports = load_exports(files)
    (output_folder(spark, "validation") / "quarantine").write_table(
        exports.quarantine(files)
    )
    return exports.report.select(
        "file_id", "status", "bad_row_no", "loaded_rows", "first_ts", "last_ts"
    )


def merge_overlapping_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Merge older and then newer uploads into a stored per-meter history, keeping the latest upload where they overlap."""
    files = _read_export_files(spark, tables)
    history = ExportHistory(output_folder(spark, "history"))
    upload_batch = arrival_group(files, "uploaded_at", HISTORY_LOADS)
    rows = load_exports(files).rows
    for batch_index in range(HISTORY_LOADS):
        history.merge(
            f"uploads-{batch_index}", rows.where(upload_batch == F.lit(batch_index))
        )
    return history.read()


def _read_export_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_exports(spark, table_path(tables, "export_files"))


def _run_detector(spark: SparkSession, tables: str, detector: Detector) -> Run:
    return run_on_exports(
        table_path(tables, "export_files"), output_folder(spark, "runs"), detector
    )


def _load_and_write_exports(
    files: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    exports = load_exports(files, layout)
    outputs = {
        "readings": exports.rows.drop("uploaded_at"),
        "rejected": exports.rejected,
    }
    return output_folder(files.sparkSession, "exports").write_tables(**outputs)[
        "readings"
    ]
