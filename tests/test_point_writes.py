"""Tests for the number of shuffles needed to write a load's scored points."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from meterwatch.plans.upkeep import IncrementalScores
from tests.support import (
    make_feed_df,
    make_feed_rows,
    get_physical_plan,
    make_sawtooth_load,
)


def test_writing_points_adds_no_shuffle_after_scoring(spark, folder):
    scores = IncrementalScores(folder)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        scores.load(
            "first", make_feed_df(spark, make_feed_rows(make_sawtooth_load(200)))
        )
    (points_df,) = (
        call.args[0]._df
        for call in write_spy.call_args_list
        if "/points/" in call.args[1]
    )
    assert get_physical_plan(points_df).count("Exchange") == 1
    assert scores.points.read().count() == 200
