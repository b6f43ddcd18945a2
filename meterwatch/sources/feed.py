"""The live feed of meter readings. Redelivered rows are exact duplicates, including ``reading_id``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions.cells import is_finite
from meterwatch.operators.readings import Readings
from meterwatch.sources.tables import (
    invalid_reading_reason,
    read_table,
    required_column,
)

FEED_SCHEMA = "reading_id bigint, meter_id bigint, ts timestamp_ntz, kw double, received_at timestamp_ntz"
FEED_COLUMNS = ("reading_id", "meter_id", "ts", "kw", "received_at")
READING_KEY_COLUMNS = ("reading_id", "meter_id", "ts")
LATENESS_THRESHOLD = timedelta(hours=2)
ON_TIME = "on_time"


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_readings")


def read_fleet(spark: SparkSession, tables_dir: str) -> Readings:
    """Load the valid readings from the stored feed, with one series per meter."""
    return filter_valid_readings(read_feed(spark, tables_dir))


def filter_valid_readings(feed: DataFrame, *extra_cols: str) -> Readings:
    """Return rows with a timestamp and a finite value as one series per meter, passing ``extra_cols`` through."""
    column_roles = {
        "ts": "time",
        "kw": "value",
        "meter_id": "meter",
        "reading_id": "identity",
    }
    for name, role in column_roles.items():
        required_column(feed, name, role)
    valid_rows = feed.where(F.col("ts").isNotNull() & is_finite(F.col("kw")))
    return Readings(
        valid_rows.select(*READING_KEY_COLUMNS, "kw", *extra_cols),
        ("meter_id",),
        ("reading_id",),
    )


def is_late() -> Column:
    return F.col("received_at") > F.col("ts") + F.lit(LATENESS_THRESHOLD)


def classify_route() -> Column:
    """Return the rejection reason for an invalid row, otherwise ``late`` or ``on_time``."""
    return F.coalesce(
        invalid_reading_reason(), F.when(is_late(), "late"), F.lit(ON_TIME)
    )
