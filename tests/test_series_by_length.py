"""Tests for the serialisation and scan overhead of the short- and long-series paths."""

from unittest import mock

from pyspark.sql import GroupedData

from meterwatch.operators.features import training_rows
from meterwatch.operators.readings import ordered_series
from meterwatch.operators.short_series import ShortSeries
from meterwatch.parameters import FeatureParams
from meterwatch.sources.feed import filter_valid_readings
from tests.support import (
    assert_same_rows,
    override_block_size,
    make_feed_df,
    make_feed_rows,
    get_physical_plan,
    make_readings,
)


def test_short_series_is_passed_to_udf_as_single_row(spark):
    rows = (
        make_feed_rows(range(200))
        + make_feed_rows(range(96), 2)
        + make_feed_rows(range(95), 3)
    )
    readings = make_readings(spark, rows[::-1] + rows[:20])
    short_series = ShortSeries.of(readings, FeatureParams())
    schema = short_series.schema_with("copy double")
    with mock.patch.object(
        GroupedData, "applyInArrow", autospec=True, side_effect=GroupedData.applyInArrow
    ) as apply_spy:
        actual_df = short_series.apply(
            lambda table, block: table.append_column("copy", table["kw"]), schema
        )
    assert dict(apply_spy.call_args.args[0].count().collect()) == {1: 1, 2: 1, 3: 1}
    actual_df = actual_df.drop("copy")
    assert_same_rows(
        actual_df,
        training_rows(readings, FeatureParams()).rows.select(actual_df.columns),
        tolerance=0,
    )


def test_long_series_path_does_not_rescan_input_for_short_series(spark, folder):
    feed_df = folder.write_table(
        make_feed_df(spark, make_feed_rows(range(200)) + make_feed_rows(range(50), 2))
    )
    with override_block_size(spark, 64):
        readings = filter_valid_readings(feed_df).counted()
    long_series_df = ordered_series(readings.split_by_length()[1]).rows
    assert "FileScan" not in get_physical_plan(long_series_df)
    assert sorted(row.seq for row in long_series_df.collect()) == list(range(1, 201))
    assert ordered_series(readings.split_by_length(most_rows=40)[1]).rows.count() == 250
