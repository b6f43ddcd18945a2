"""Z-score, autoencoder and hybrid anomaly detectors."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.events import group_events
from meterwatch.operators.readings import Readings
from meterwatch.operators.scoring import combined_flag
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import SCORE_COLUMNS, score_readings, zscore_step
from meterwatch.parameters import (
    EventParams,
    FeatureParams,
    TrainingParams,
    ZScoreParams,
)
from meterwatch.plans.autoencoders import FitResult, fit_autoencoders

COMBINE_MODES = ("or", "and")


@dataclass(frozen=True)
class Detection:
    """A detector's result: scored ``points``, output ``columns`` and any fitted models."""

    points: Series
    columns: tuple[str, ...]
    fitted: FitResult | None = None

    def reusable(self) -> Detection:
        """Return this detection with its points materialized for reuse, unless training already materialized them."""
        return self if self.fitted else replace(self, points=self.points.materialize())

    def point_table(self, *id_columns: str, in_order: bool = False) -> DataFrame:
        """Return all scored readings, with ``id_columns`` followed by the output columns."""
        rows = self.points.sorted_rows() if in_order else self.points.rows
        return rows.withColumn("value", F.col("kw")).select(*id_columns, *self.columns)

    def event_table(self, params: EventParams = EventParams()) -> DataFrame:
        return group_events(
            self.points, "is_anom", params.freq_minutes, params.max_gap_minutes
        )


@dataclass(frozen=True)
class ZScoreDetector:
    """Flags sustained deviations from the rolling median."""

    name: ClassVar[str] = "zscore"
    zscore: ZScoreParams = ZScoreParams()

    def detect(self, readings: Readings) -> Detection:
        return Detection(
            score_readings(readings, self.zscore), ("kw", "value", *SCORE_COLUMNS)
        )


@dataclass(frozen=True)
class AutoencoderDetector:
    """Trains on all readings of a series and flags the highest reconstruction errors, even in anomaly-free data."""

    name: ClassVar[str] = "autoencoder"
    training: TrainingParams = TrainingParams()
    features: FeatureParams = FeatureParams()

    def detect(self, readings: Readings) -> Detection:
        fitted = fit_autoencoders(readings, self.features, self.training)
        return Detection(
            fitted.points.with_columns(is_anom=F.col("ae_anom")),
            ("value", "ae_error", "is_anom"),
            fitted,
        )


@dataclass(frozen=True)
class HybridDetector:
    """Trains an autoencoder on readings not flagged by the z-score, and combines the two flags with OR or AND."""

    name: ClassVar[str] = "hybrid"
    zscore: ZScoreParams = ZScoreParams()
    training: TrainingParams = TrainingParams()
    features: FeatureParams = FeatureParams()
    combine_mode: str = "or"

    def __post_init__(self) -> None:
        if self.combine_mode.lower() not in COMBINE_MODES:
            raise ValueError(
                f"combine_mode must be one of {COMBINE_MODES}, got {self.combine_mode!r}"
            )

    def detect(self, readings: Readings) -> Detection:
        fitted = fit_autoencoders(
            readings, self.features, self.training, zscore_step(self.zscore)
        )
        points = fitted.points.with_columns(
            is_anom=combined_flag(F.lit(self.combine_mode.lower() == "and"))
        )
        return Detection(
            points,
            ("value", "robust_z", "z_anom", "ae_error", "ae_anom", "is_anom"),
            fitted,
        )


Detector = ZScoreDetector | AutoencoderDetector | HybridDetector
