"""Score the live feed with a stored autoencoder and a fixed per-meter calibration."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.clock import timestamp_ntz_lit
from meterwatch.functions.network import Network
from meterwatch.operators.features import feature_rows, has_features, with_features
from meterwatch.operators.readings import Readings
from meterwatch.operators.scaling import fit_scalers, standardise
from meterwatch.operators.scoring import fit_thresholds, with_alarms
from meterwatch.operators.series import Series
from meterwatch.parameters import FeatureParams, TrainingParams
from meterwatch.plans.autoencoders import find_series_without_model
from meterwatch.plans.stored_model import TIE_TOLERANCE, with_errors
from meterwatch.sources.feed import READING_KEY_COLUMNS, is_late, filter_valid_readings
from meterwatch.streaming.ordered import OrderedJob


@dataclass(frozen=True)
class ModelScores(OrderedJob):
    """Scores each reading at or after ``live_from`` with ``network`` and appends the results to ``scores``.

    Meters without a calibration are not scored; they are listed in ``uncalibrated``.
    """

    network: Network = field(repr=False)
    live_from: datetime
    features: FeatureParams = FeatureParams()
    percentile: float = TrainingParams.percentile

    def calibrate(self, feed: DataFrame) -> None:
        """Fit and store each meter's scaler and threshold from on-time readings before ``live_from``. Call this first."""
        if (self.folder / "calibration").exists():
            return
        history = filter_valid_readings(
            feed.where(~is_late() & (F.col("ts") < timestamp_ntz_lit(self.live_from)))
        )
        train_set = (
            feature_rows(history, self.features)
            .with_columns(is_train=F.lit(True))
            .materialize()
        )
        scalers = fit_scalers(train_set, self.features.names)
        errors = with_errors(
            standardise(train_set, scalers, self.features.names), self.network
        )
        thresholds = fit_thresholds(
            errors.keep("is_train", "ae_error").materialize(), self.percentile
        )
        (self.folder / "calibration").write_table(
            scalers.join(thresholds.hint("merge"), "meter_id")
        )

    @property
    def history_rows(self) -> int:
        return self.features.rows_before

    def score(self, readings: Readings) -> Series:
        return with_features(readings, self.features)

    def outputs(
        self, points: Series, horizon: Column | None, batch_id: int
    ) -> dict[str, DataFrame]:
        live = points.where(
            F.col("is_new")
            & has_features(self.features)
            & (F.col("ts") >= timestamp_ntz_lit(self.live_from))
        )
        calibration = live.matching((self.folder / "calibration").read_table())
        errors = with_errors(
            standardise(live, calibration, self.features.names), self.network
        )
        classified = with_alarms(errors, calibration, TIE_TOLERANCE).rows
        scores = classified.withColumnsRenamed({"kw": "value", "ae_anom": "is_anom"})
        return {
            "scores": scores.select(
                *READING_KEY_COLUMNS, "value", "ae_error", "threshold", "is_anom"
            ),
            "uncalibrated": find_series_without_model(
                live.rows, calibration, live.keys
            ),
        }
