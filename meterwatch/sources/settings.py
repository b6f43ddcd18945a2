"""Per-meter detector settings, stored as a history table in which each row is a full snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.parameters import MIN_WINDOW_ROWS, TrainingParams, ZScoreParams
from meterwatch.storage.keyed_table import latest_per_key
from meterwatch.storage.workspace import materialize

# Defaults for null fields. The two event settings stay null because their defaults are derived from the readings.
DEFAULTS = {
    "window_rows": ZScoreParams.window_rows,
    "z_thresh": ZScoreParams.z_thresh,
    "min_consecutive": ZScoreParams.min_consecutive,
    "ae_percentile": TrainingParams.percentile,
    "both_needed": False,
}


def current_settings(history: DataFrame) -> DataFrame:
    """Return each meter's latest settings, with NaN as null. ``both_needed`` is true only for combine mode "and"."""
    float_cols = ("z_thresh", "max_gap_minutes", "freq_minutes", "ae_percentile")
    cleaned = history.select(
        "meter_id",
        "changed_at",
        "setting_id",
        "window_rows",
        "min_consecutive",
        *(F.when(~F.isnan(name), F.col(name)).alias(name) for name in float_cols),
        (F.lower("combine_mode") == "and").alias("both_needed"),
    )
    return materialize(
        latest_per_key(cleaned, ["meter_id"], ["changed_at", "setting_id"])
    )


def settings_rejection_reason(with_autoencoder: bool) -> Column:
    """Return the reason a meter's settings are invalid for scoring, or null if they are valid."""
    reason = F.when(
        F.col("window_rows") < MIN_WINDOW_ROWS,
        f"window_rows is under {MIN_WINDOW_ROWS}",
    )
    if with_autoencoder:
        reason = reason.when(
            ~F.col("ae_percentile").between(0, 100), "ae_percentile is outside 0 to 100"
        )
    return reason
