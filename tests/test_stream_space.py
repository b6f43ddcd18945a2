"""Tests for cleanup of the temporary tables that streaming jobs write to disk."""

import pytest

from meterwatch.storage.workspace import scratch_tables, shared_folder


def test_scratch_tables_are_removed_on_failure(spark):
    before = set(shared_folder(spark).names())
    with pytest.raises(InterruptedError), scratch_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5
        raise InterruptedError
    assert set(shared_folder(spark).names()) <= before
