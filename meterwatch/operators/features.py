"""Lag, rolling and calendar features used as autoencoder inputs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.clock import calendar_features
from meterwatch.functions.rolling import rolling_mean_std
from meterwatch.operators.readings import (
    Readings,
    RollingStep,
    apply_rolling_steps,
    split_into_blocks,
)
from meterwatch.operators.series import Series
from meterwatch.parameters import CALENDAR_FEATURES, FeatureParams


def with_features(
    readings: Readings,
    params: FeatureParams = FeatureParams(),
    *extra_steps: RollingStep,
) -> Series:
    """Add feature columns to every reading. Features are null where there is insufficient history.

    ``extra_steps`` share the same shuffle and Python UDF call, which avoids joining their columns later.
    """

    def compute(block: pa.Table) -> dict[str, np.ndarray]:
        return dict(
            zip(
                params.rolling_names,
                rolling_mean_std(block["kw"].to_numpy(), params.roll_window),
            )
        )

    steps = (
        RollingStep(
            compute, dict.fromkeys(params.rolling_names, "double"), params.rows_before
        ),
        *extra_steps,
    )
    series = split_into_blocks(readings, *steps)
    lags = {
        name: F.lag("kw", lag).over(series.window)
        for name, lag in zip(params.lag_names, params.lags)
    }
    return apply_rolling_steps(series.with_columns(**lags), *steps).with_columns(
        **calendar_features(F.col("ts"))
    )


def feature_matrix(block: pa.Table, params: FeatureParams) -> np.ndarray:
    """Build features from a sorted block's ``kw`` and calendar columns, skipping the first ``rows_before`` rows."""
    kw = block["kw"].to_numpy()
    indices = np.arange(params.rows_before, block.num_rows)
    columns = (
        *rolling_mean_std(kw, params.roll_window),
        *(block[name].to_numpy() for name in CALENDAR_FEATURES),
    )
    return np.column_stack(
        [
            *(kw[indices - lag] for lag in (0, *params.lags)),
            *(column[indices] for column in columns),
        ]
    )


def materialize_features(features: Series) -> Series:
    """Materialize feature rows. Calendar features are derived from ``ts`` rather than stored."""
    return (
        features.drop(*CALENDAR_FEATURES)
        .materialize()
        .with_columns(**calendar_features(F.col("ts")))
    )


def has_features(params: FeatureParams) -> Column:
    return F.col("seq") > params.rows_before


def feature_rows(
    readings: Readings,
    params: FeatureParams = FeatureParams(),
    *extra_steps: RollingStep,
) -> Series:
    """Return the readings that have all features. ``extra_steps`` still run on the unfiltered series.

    ``gap_us`` is null for the first remaining row, because cadence is measured between remaining rows only.
    """
    complete = with_features(readings, params, *extra_steps).where(has_features(params))
    return complete.with_columns(
        gap_us=F.when(F.col("seq") > params.rows_before + 1, F.col("gap_us"))
    )


def screened_feature_rows(
    readings: Readings,
    zscore_step: RollingStep,
    params: FeatureParams = FeatureParams(),
) -> Series:
    """Return feature rows with ``robust_z`` and ``z_anom`` from ``zscore_step``. ``is_train`` marks non-anomalies."""
    series = feature_rows(readings, params, zscore_step.only("robust_z", "is_anom"))
    return series.with_rows(
        series.rows.withColumnRenamed("is_anom", "z_anom")
    ).with_columns(is_train=~F.col("z_anom"))


def training_rows(
    readings: Readings, params: FeatureParams, zscore_step: RollingStep | None = None
) -> Series:
    """Return feature rows with ``is_train``, which is true unless the optional ``zscore_step`` flags the row."""
    if zscore_step is None:
        return feature_rows(readings, params).with_columns(is_train=F.lit(True))
    return screened_feature_rows(readings, zscore_step, params)
