"""Tests for features, scalers and the train/validation split against hand-computed values."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.functions.clock import calendar_features, timestamp_ntz_lit
from meterwatch.functions.rolling import rolling_mean_std
from meterwatch.operators.features import feature_rows
from meterwatch.operators.readings import ordered_series
from meterwatch.operators.scaling import fit_scalers, standardise
from meterwatch.operators.training import with_roles
from meterwatch.parameters import FeatureParams
from tests.support import make_feed_rows, make_readings


def test_features_start_at_96th_reading(spark, any_blocks):
    (row,) = feature_rows(
        make_readings(
            spark, make_feed_rows(range(96)) + make_feed_rows(range(95), meter=2)
        )
    ).rows.collect()
    assert (row.kw, row.lag_1, row.lag_24, row.roll_mean_96, row.gap_us) == (
        95,
        94,
        71,
        47.5,
        None,
    )
    assert row.roll_std_96 == pytest.approx(27.856777)


def test_lags_and_rolling_window_are_configurable(spark):
    params = FeatureParams(lags=(5,), roll_window=3)
    (row,) = (
        feature_rows(make_readings(spark, make_feed_rows(range(6))), params)
        .rows.select(*params.names[:4])
        .collect()
    )
    assert row.asDict() == {"kw": 5, "lag_5": 0, "roll_mean_3": 4, "roll_std_3": 1}


def test_calendar_features_ignore_seconds_and_start_week_on_monday(spark):
    row = (
        spark.range(1)
        .withColumns(
            calendar_features(timestamp_ntz_lit(datetime(2024, 1, 1, 6, 0, 59)))
        )
        .first()
    )
    assert (row.hour_sin, row.hour_cos, row.dow_sin, row.dow_cos) == pytest.approx(
        (1, 0, 0, 1)
    )


def test_outlier_outside_window_does_not_affect_rolling_stats():
    means, stds = rolling_mean_std(np.array([1e15] + [0.1] * 100), 96)
    assert (means[-1], stds[-1]) == (0.1, 0.0)


def test_scaler_uses_population_std_and_only_centres_constant_features(spark):
    series = ordered_series(make_readings(spark, make_feed_rows([1, 2, 3, 2])))
    series = series.with_columns(level=F.when(F.col("seq") < 4, 7.0).otherwise(9.0))
    vectors = standardise(
        series, fit_scalers(series.where("seq < 4"), ["kw", "level"]), ["kw", "level"]
    )
    expected = [[-1.224745, 0], [0, 0], [1.224745, 0], [0, 2]]
    np.testing.assert_allclose(
        [row.features for row in vectors.rows.orderBy("seq").collect()],
        expected,
        atol=1e-6,
    )


def test_scaler_detects_large_constant_across_blocks(spark, any_blocks):
    (scaler,) = fit_scalers(
        ordered_series(make_readings(spark, make_feed_rows([1e9 + 0.1] * 300))), ["kw"]
    ).collect()
    assert (scaler.training_rows, scaler["mean"], scaler.scale) == (
        300,
        [1e9 + 0.1],
        [1.0],
    )


def test_holds_out_last_tenth_of_training_rows(spark, any_blocks):
    series = ordered_series(
        make_readings(spark, make_feed_rows(range(110)) + make_feed_rows([1], meter=2))
    )
    roles = with_roles(
        series.with_columns(is_train=~F.col("seq").between(11, 15)).materialize(), 0.1
    )
    expected = (
        ["fit"] * 10
        + ["excluded"] * 5
        + ["fit"] * 84
        + ["validation"] * 11
        + ["validation"]
    )
    assert [row.role for row in roles.rows.orderBy("reading_id").collect()] == expected
