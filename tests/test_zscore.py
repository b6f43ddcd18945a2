"""Test the robust z-score against hand-calculated and brute-force expected values."""

import math
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterwatch.functions.rolling import run_lengths, trailing_median
from meterwatch.operators.clock_window import score_by_time_window
from meterwatch.operators.readings import compute_rolling_columns
from meterwatch.operators.zscore import approximate_zscore_step, score_readings
from meterwatch.parameters import ZScoreParams
from tests.support import (
    assert_same_rows,
    at,
    override_block_size,
    make_daily_load,
    make_feed_rows,
    make_readings,
    make_sawtooth_load,
)


def collect_scored_rows(spark, values, params=ZScoreParams()):
    return (
        score_readings(make_readings(spark, make_feed_rows(values)), params)
        .rows.orderBy("seq")
        .collect()
    )


def test_scores_start_after_median_and_mad_warmup_and_flags_are_never_null(spark):
    rows = collect_scored_rows(spark, make_sawtooth_load(200))
    assert [row["median"] is None for row in rows] == [True] * 66 + [False] * 134
    assert [row.robust_z is None for row in rows] == [True] * 132 + [False] * 68
    assert {(row.is_point_anom, row.is_anom) for row in rows} == {(False, False)}


def test_residuals_use_per_row_rolling_median(spark):
    last_row = collect_scored_rows(spark, range(60), ZScoreParams(window_rows=20))[-1]
    assert (last_row["median"], last_row.mad, last_row.robust_z) == pytest.approx(
        (49.5, 9.5, 0.6745)
    )


def test_small_change_in_constant_series_yields_extreme_zscore(spark):
    rows = collect_scored_rows(spark, [100.0] * 150 + [100.01] * 3 + [100.0] * 47)
    assert [row.robust_z for row in rows if row.is_anom] == pytest.approx(
        [6_745_000] * 3
    )


def test_anomaly_run_is_confirmed_from_first_row_regardless_of_sign(spark, any_blocks):
    spikes = {150: 50, 151: 50, 152: 50, 170: 50, 171: 50, 190: 50, 191: -50, 192: 50}
    rows = collect_scored_rows(spark, make_sawtooth_load(200, spikes))
    assert [row.seq - 1 for row in rows if row.is_point_anom] == list(spikes)
    assert [row.seq - 1 for row in rows if row.is_anom] == [
        150,
        151,
        152,
        190,
        191,
        192,
    ]
    assert (rows[150].robust_z, rows[191].robust_z) == pytest.approx((32.376, -34.3995))


def test_rejects_window_smaller_than_twenty_rows():
    with pytest.raises(ValueError, match="at least 20"):
        ZScoreParams(window_rows=19)


@given(
    st.lists(st.floats(-1e6, 1e6) | st.just(math.nan), min_size=1),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_trailing_median_matches_brute_force(values, window_size, min_values):
    raw_windows = (
        values[max(end - window_size, 0) : end] for end in range(1, len(values) + 1)
    )
    windows = [
        [value for value in raw_window if not math.isnan(value)]
        for raw_window in raw_windows
    ]
    expected = [
        np.median(window) if len(window) >= min_values else math.nan
        for window in windows
    ]
    np.testing.assert_allclose(
        trailing_median(np.array(values), window_size, min_values), expected
    )


def test_run_lengths():
    assert list(run_lengths(np.array([True, False, False, True, True, True]))) == [
        1,
        2,
        2,
        3,
        3,
        3,
    ]


def compute_time_window_medians(slots, values, window_slots):
    windows = (
        values[: end + 1][slots[: end + 1] > slots[end] - window_slots]
        for end in range(len(values))
    )
    return np.array(
        [
            np.nanmedian(window) if (~np.isnan(window)).sum() >= 67 else np.nan
            for window in windows
        ]
    )


def test_time_window_median_and_mad_are_exact_across_blocks(spark, any_blocks):
    rng = np.random.default_rng(3)
    dense_gaps = rng.integers(0, 3, 5000)
    zero_gaps = np.zeros(1500, int)
    sparse_gaps = rng.integers(0, 40, 500)
    slot_gaps = np.concatenate([dense_gaps, [3000], zero_gaps, sparse_gaps])
    series_by_meter = {
        1: (slot_gaps.cumsum(), rng.integers(0, 30, 7000) + np.arange(7000) // 100.0),
        2: (np.arange(4000), make_daily_load(4000, 4)),
        3: (np.arange(50), make_daily_load(50, 5)),
    }
    rows = [
        row
        for meter_id, (slots, kw) in series_by_meter.items()
        for row in make_feed_rows(kw, meter_id, [*map(at, slots.tolist())])
    ]
    scored_pdf = (
        score_by_time_window(make_readings(spark, rows), timedelta(minutes=15 * 3000))
        .orderBy("reading_id")
        .toPandas()
    )
    for meter_id, (slots, kw) in series_by_meter.items():
        expected_medians = compute_time_window_medians(slots, kw, 3000)
        meter_pdf = scored_pdf[scored_pdf.meter_id == meter_id]
        np.testing.assert_array_equal(meter_pdf["median"], expected_medians)
        np.testing.assert_array_equal(
            meter_pdf["mad"],
            compute_time_window_medians(slots, np.abs(kw - expected_medians), 3000),
        )


def test_approximate_median_rank_error_is_within_three_percent_on_steep_ramp(spark):
    readings = make_readings(spark, make_feed_rows(np.arange(3000.0) ** 2))
    baseline_df = compute_rolling_columns(
        readings, approximate_zscore_step()
    ).rows.drop("block")
    baseline_pdf = baseline_df.orderBy("seq").toPandas()
    for values, estimates in (
        (baseline_pdf.kw, baseline_pdf["median"]),
        ((baseline_pdf.kw - baseline_pdf["median"]).abs(), baseline_pdf["mad"]),
    ):
        for end, estimate in enumerate(estimates, start=1):
            sorted_values = np.sort(values[max(end - 672, 0) : end].dropna())
            assert np.isnan(estimate) == (len(sorted_values) < 67)
            if len(sorted_values) >= 67:
                assert (
                    sorted_values[math.floor(0.47 * len(sorted_values)) - 1]
                    <= estimate
                    <= sorted_values[math.ceil(0.53 * len(sorted_values))]
                )
    with override_block_size(spark, 700):
        assert_same_rows(
            compute_rolling_columns(readings, approximate_zscore_step()).rows.drop(
                "block"
            ),
            baseline_df,
            tolerance=0,
        )
