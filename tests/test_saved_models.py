"""Tests for scoring with saved models."""

from meterwatch.plans.autoencoders import score_with_models
from meterwatch.plans.detectors import AutoencoderDetector
from tests.support import (
    assert_same_rows,
    override_block_size,
    checkpoints,
    make_daily_load,
    make_feed_rows,
    make_readings,
)


def test_saved_models_score_short_series_without_checkpointing_features(spark, folder):
    common_rows = make_feed_rows(make_daily_load(600, seed=1)) + make_feed_rows(
        make_daily_load(300, seed=2), 2
    )
    fitted = (
        AutoencoderDetector()
        .detect(make_readings(spark, common_rows + make_feed_rows(range(120), 3)))
        .fitted
    )
    models_df = folder.write_table(fitted.models)
    columns = ["reading_id", "ae_error", "ae_anom"]
    with override_block_size(spark, 400), checkpoints(spark) as checkpointed_dfs:
        points_df = score_with_models(
            make_readings(spark, common_rows + make_feed_rows(range(120), 4)), models_df
        )
    assert_same_rows(
        points_df.select(columns),
        fitted.points.rows.where("meter_id < 3").select(columns),
    )
    (features_df,) = (df for df in checkpointed_dfs if "lag_1" in df.columns)
    assert features_df.select("meter_id").distinct().collect() == [(1,)]
