"""Run detection across the fleet in a single job, using per-meter settings."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.network import Network
from meterwatch.operators.clock_window import score_in_tiles
from meterwatch.operators.events import group_events
from meterwatch.operators.features import screened_feature_rows
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.ordering import GroupSizes, get_block_rows
from meterwatch.operators.readings import (
    Readings,
    ordered_series,
    compute_rolling_columns,
)
from meterwatch.operators.scoring import combined_flag
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import per_series_zscore_step
from meterwatch.parameters import MIN_WINDOW_ROWS, FeatureParams, ZScoreParams
from meterwatch.plans.stored_model import calibrate_alarms, scaled_vectors, with_errors
from meterwatch.sources.settings import (
    DEFAULTS,
    current_settings,
    settings_rejection_reason,
)
from meterwatch.storage.workspace import materialize


@dataclass(frozen=True)
class ConfiguredFleet:
    """Fleet ``readings`` and each meter's current ``settings``, with a rejection ``reason`` for invalid settings."""

    readings: Readings
    settings: DataFrame

    @classmethod
    def of(
        cls, readings: Readings, settings_history: DataFrame, with_autoencoder: bool
    ) -> ConfiguredFleet:
        return cls(
            readings,
            current_settings(settings_history).withColumn(
                "reason", settings_rejection_reason(with_autoencoder)
            ),
        )

    @property
    def rejected(self) -> DataFrame:
        """Meters excluded from scoring, with the rejection reason."""
        return self.settings.where(F.col("reason").isNotNull()).select(
            "meter_id", "setting_id", "reason"
        )

    def events(self) -> DataFrame:
        """Return the z-score anomaly events."""
        readings = self.accepted("freq_minutes", "max_gap_minutes")
        points = compute_rolling_columns(readings, per_series_zscore_step())
        return group_events(
            points, "is_anom", F.col("freq_minutes"), F.col("max_gap_minutes")
        )

    def hybrid_points(
        self, network: Network, params: FeatureParams = FeatureParams()
    ) -> Series:
        """Score the feature rows with the z-score and a pretrained ``network``, and add the combined flag."""
        readings = self.accepted("ae_percentile", "both_needed")
        features = screened_feature_rows(readings, per_series_zscore_step(), params)
        points = calibrate_alarms(
            with_errors(scaled_vectors(features, params.names), network),
            F.col("ae_percentile"),
        )
        return points.with_columns(is_anom=combined_flag(F.col("both_needed")))

    def accepted(self, *extra_settings: str) -> Readings:
        """Return the readings of non-rejected meters, joined with their z-score settings and ``extra_settings``."""
        setting_names = [
            *(field.name for field in fields(ZScoreParams)),
            *extra_settings,
        ]
        lookup = with_join_hint(
            self.settings.select("meter_id", "reason", *setting_names)
        )
        rows = (
            self.readings.rows.join(lookup, "meter_id", "left")
            .where(F.col("reason").isNull())
            .drop("reason")
        )
        defaults = {name: DEFAULTS[name] for name in setting_names if name in DEFAULTS}
        readings = self.readings.with_rows(rows.fillna(defaults))
        max_lookback = max(
            get_block_rows(rows.sparkSession), ZScoreParams().rows_before
        )
        has_large_window = per_series_zscore_step().before > max_lookback
        return (
            readings
            if self.settings.fillna(defaults).where(has_large_window).isEmpty()
            else _score_large_windows(readings, has_large_window)
        )


def _score_large_windows(readings: Readings, has_large_window: Column) -> Readings:
    """Pre-score long series in tiles when their lookback spans many blocks, so they need no block overlap later."""
    large_window_rows = readings.rows.where(has_large_window)
    sizes = GroupSizes.of(large_window_rows, readings.keys)
    if not sizes.long_groups:
        return readings
    long_series = ordered_series(
        readings.with_rows(sizes.long_rows(large_window_rows))
    ).with_columns(
        clock=F.col("seq"),
        tick=F.when(F.col("seq") > 1, 1),
        span=F.col("window_rows"),
        min_values=F.greatest(
            F.floor(F.col("window_rows") / 10), F.lit(MIN_WINDOW_ROWS)
        ),
    )
    precomputed_columns = (
        F.col("robust_z").alias("given_z"),
        F.col("is_anom").alias("given_anom"),
    )
    scored = materialize(
        score_in_tiles(long_series).select(
            *large_window_rows.columns, *precomputed_columns
        )
    )
    scored = scored.withColumns({"window_rows": F.lit(1), "min_consecutive": F.lit(1)})
    return readings.with_rows(
        sizes.short_rows(readings.rows).unionByName(scored, allowMissingColumns=True)
    )
