"""Tests for wall-clock timestamp arithmetic."""

from datetime import datetime, timedelta

from meterwatch.functions.clock import micros_between
from meterwatch.session import create_local_dataframe
from tests.support import get_physical_plan


def test_micros_between_is_exact_without_decimal_arithmetic(spark, folder):
    dst_transition = (datetime(2025, 3, 9, 1, 59, 59, 999_999), datetime(2025, 3, 9, 3))
    intervals = [
        dst_transition,
        (datetime(9999, 12, 31, 0, 0, 0, 1), datetime(1901, 1, 1)),
        (None, datetime.max),
    ]
    intervals_df = folder.write_table(
        create_local_dataframe(
            spark, intervals, "start timestamp_ntz, end timestamp_ntz"
        )
    )
    durations_df = intervals_df.select(
        micros_between(intervals_df["start"], intervals_df["end"])
    )
    assert "decimal" not in get_physical_plan(durations_df)
    expected = {
        start and (end - start) // timedelta(microseconds=1) for start, end in intervals
    }
    assert {duration for (duration,) in durations_df.collect()} == expected
