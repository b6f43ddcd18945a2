"""Tests for per-meter detector settings."""

from pyspark.sql import functions as F

from meterwatch.operators.features import screened_feature_rows
from meterwatch.operators.readings import split_into_blocks
from meterwatch.operators.zscore import per_series_zscore_step
from meterwatch.plans.configured import ConfiguredFleet
from meterwatch.queries import zscore
from meterwatch.session import create_local_dataframe
from meterwatch.sources.tables import read_table
from tests.support import (
    MONDAY,
    assert_same_rows,
    override_block_size,
    make_daily_load,
    make_feed_rows,
    make_readings,
)

BLOCK_ROWS = 250


def test_multi_block_windows_and_runs_are_exact_with_bounded_overlap(
    spark, small_tables
):
    load = make_daily_load(9_000, seed=1)
    load[[*range(5_000, 5_699), *range(8_000, 8_700)]] += 5_000
    readings = make_readings(
        spark,
        make_feed_rows(load)
        + make_feed_rows(load[:200], 2)
        + make_feed_rows(load[4_700:5_100], 3),
    )
    empty_settings_df = read_table(spark, small_tables, "detector_settings").limit(0)
    schema = "setting_id long, meter_id long, changed_at timestamp_ntz, window_rows int, min_consecutive int"
    settings = [
        (1, 1, MONDAY, 20 * BLOCK_ROWS, 700),
        (2, 2, MONDAY, 900, 1),
        (3, 3, MONDAY, 30, 2),
    ]
    settings_df = create_local_dataframe(spark, settings, schema)
    fleet = ConfiguredFleet.of(
        readings,
        empty_settings_df.unionByName(settings_df, allowMissingColumns=True),
        with_autoencoder=False,
    )

    def compute_scores(accepted_readings):
        return screened_feature_rows(
            accepted_readings, per_series_zscore_step()
        ).rows.select("reading_id", "robust_z", "z_anom")

    expected = compute_scores(fleet.accepted()).toArrow()
    with override_block_size(spark, BLOCK_ROWS):
        accepted_readings = fleet.accepted()
        block_sizes_df = (
            split_into_blocks(accepted_readings, per_series_zscore_step())
            .rows.groupBy("meter_id", "block")
            .count()
        )
        assert block_sizes_df.agg(F.max("count")).first()[0] < 2 * BLOCK_ROWS
        assert_same_rows(compute_scores(accepted_readings), expected)
    assert expected.to_pandas().query("reading_id < 2_000_000").z_anom.sum() == 700


def test_meters_with_invalid_settings_are_reported(spark, awkward_tables, outputs):
    zscore.configured_events(spark, awkward_tables)
    assert sorted(
        row.meter_id for row in (outputs / "rejected-settings").read_table().collect()
    ) == [3, 60]
