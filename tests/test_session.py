"""Tests for the Spark session helpers."""

import pytest

from meterwatch.session import map_concurrently, unless_set
from tests.support import setting

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_temporary_default_respects_user_config_and_is_unset_on_exit(spark):
    with unless_set(spark, CONFIG_KEY, 5):
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None
    with setting(spark, CONFIG_KEY, 7), unless_set(spark, CONFIG_KEY, 5):
        assert spark.conf.get(CONFIG_KEY) == "7"


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), range(6)
    ) == [*range(6)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
