"""Tests that a long series does not affect the processing cost or results of short series in the same job."""

import pytest

from meterwatch.plans.detectors import AutoencoderDetector, HybridDetector
from meterwatch.sources.feed import READING_KEY_COLUMNS
from tests.support import (
    assert_same_rows,
    override_block_size,
    checkpoints,
    make_daily_load,
    make_feed_rows,
    make_readings,
)


@pytest.mark.parametrize(
    "detector",
    [HybridDetector(), AutoencoderDetector()],
    ids=lambda detector: detector.name,
)
def test_checkpoints_features_only_for_long_series(spark, detector):
    load = make_daily_load(400, seed=2)
    load[300:304] += 2000
    readings = make_readings(
        spark,
        make_feed_rows(make_daily_load(700, seed=1))
        + make_feed_rows(load, 2)
        + make_feed_rows(range(96), 3),
    )
    unsplit = detector.detect(readings)
    with override_block_size(spark, 500), checkpoints(spark) as checkpointed_dfs:
        mixed = detector.detect(readings)
    (features_df,) = (df for df in checkpointed_dfs if "lag_1" in df.columns)
    assert features_df.select("meter_id").distinct().collect() == [(1,)]
    assert_same_rows(
        mixed.point_table(*READING_KEY_COLUMNS, "gap_us"),
        unsplit.point_table(*READING_KEY_COLUMNS, "gap_us"),
    )
    assert_same_rows(mixed.fitted.models, unsplit.fitted.models)
