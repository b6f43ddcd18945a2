"""Tests for the parameter sweep over z-score alarm rules."""

from meterwatch.operators.zscore import score_readings
from meterwatch.parameters import ZScoreParams
from meterwatch.reports.sensitivity import alarms_by_rule
from tests.support import (
    override_block_size,
    checkpoints,
    make_feed_rows,
    make_readings,
    make_sawtooth_load,
)


def test_counts_cross_block_events_once_without_per_rule_checkpoints(spark):
    readings = make_readings(
        spark,
        make_feed_rows(
            make_sawtooth_load(
                300, dict.fromkeys([*range(126, 131), 200, 201, 280], 50)
            )
        ),
    )
    with override_block_size(spark, 64), checkpoints(spark) as checkpointed_dfs:
        actual = alarms_by_rule(
            score_readings(readings, ZScoreParams(window_rows=20)), (5, 500), (1, 3)
        ).collect()
    assert sorted(actual) == [
        (5, 1, 8, 3, 1),
        (5, 3, 5, 1, 1),
        (500, 1, 0, 0, 0),
        (500, 3, 0, 0, 0),
    ]
    assert not [df.columns for df in checkpointed_dfs if "z_thresh" in df.columns]
