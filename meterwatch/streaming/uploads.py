"""Run z-score detection on each export file as it is uploaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.plans.detectors import ZScoreDetector
from meterwatch.reports.quality import output_counts
from meterwatch.sources.exports import ExportLayout, list_empty_exports, load_exports
from meterwatch.streaming.job import StreamJob


@dataclass(frozen=True)
class UploadWatcher(StreamJob):
    """Appends each file's ``points`` and ``events``, records its status in ``files`` and quarantines it if rejected.

    A zero-byte file triggers a Spark batch but produces no row, so such files are found by listing ``upload_folder``.
    """

    detector: ZScoreDetector = ZScoreDetector()
    layout: ExportLayout = ExportLayout()
    upload_folder: str | None = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.upload_folder is not None:
            batch = batch.unionByName(self._new_empty_files(batch_id))
        exports = load_exports(batch, self.layout)
        detection = self.detector.detect(exports.readings).reusable()
        self.append(
            batch_id,
            points=detection.point_table("file_id", "row_no", "ts"),
            events=detection.event_table(),
            files=exports.report,
            quarantine=exports.quarantine(batch),
        )

    def _new_empty_files(self, batch_id: int) -> DataFrame:
        empty_files = list_empty_exports(self.folder.spark, self.upload_folder)
        self.append(batch_id, empty_files=empty_files)
        previous, current = (
            self.remembered("empty_files", batch_id + i, empty_files.schema.toDDL())
            for i in (0, 1)
        )
        return current.join(previous, "file_id", "left_anti")

    def summary(self) -> DataFrame:
        """Return the status and output statistics for each file."""
        count_columns = ["point_rows", "anomalous_points", "events"]
        stats = output_counts(self.read("points"), self.read("events"), ["file_id"])
        files = (
            self.read("files")
            .select("file_id", "status")
            .join(stats, "file_id", "left")
            .fillna(0, count_columns)
        )
        return files.select(
            "file_id", "status", *count_columns, F.col("max_event_z").alias("max_abs_z")
        )
