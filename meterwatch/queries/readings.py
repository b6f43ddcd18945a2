"""Queries on the raw feed: cleaning, cadence, gaps, stuck meters and demand quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.functions.clock import MICROS_PER_MINUTE
from meterwatch.operators.cadence import (
    approximate_cadence_table,
    cadence_table,
    find_gaps,
)
from meterwatch.operators.readings import ordered_series
from meterwatch.operators.runs import constant_value_runs
from meterwatch.reports.quality import quality_by_meter, unusable_rows
from meterwatch.reports.quantiles import daily_sketches, monthly_quantiles
from meterwatch.sources.feed import (
    READING_KEY_COLUMNS,
    read_feed,
    read_fleet,
    filter_valid_readings,
)
from meterwatch.storage.workspace import output_folder

MIN_STUCK_READINGS = 8
LOAD_PERCENTILES = (5, 25, 50, 75, 95, 99)


def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Write deduplicated valid readings, numbered per meter, and quarantine rows missing a timestamp or value."""
    feed = read_feed(spark, tables)
    gap_minutes = (F.col("gap_us") / MICROS_PER_MINUTE).alias("gap_minutes")
    clean = ordered_series(filter_valid_readings(feed)).rows.select(
        *READING_KEY_COLUMNS, "kw", "seq", gap_minutes
    )
    return output_folder(spark, "readings").write_tables(
        clean=clean, quarantine=unusable_rows(feed)
    )["clean"]


def reading_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report data quality counts over each meter's raw rows, and whether the meter has enough data to be scored."""
    return quality_by_meter(read_feed(spark, tables))


def meter_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each meter's reporting interval as the exact median gap between its readings."""
    return cadence_table(ordered_series(read_fleet(spark, tables)))


def approx_meter_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each meter's reporting interval with a sketch, for when there are too many distinct gaps to rank cheaply."""
    return approximate_cadence_table(ordered_series(read_fleet(spark, tables)))


def reading_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps over 1.5 times the series' cadence. They split events and extend the time the detector's window spans."""
    return find_gaps(ordered_series(read_fleet(spark, tables)))


def stuck_meter_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of 8 or more identical readings. The z-score misses them and scores small changes after them as extreme."""
    return constant_value_runs(
        read_fleet(spark, tables), "reading_id", MIN_STUCK_READINGS
    )


def approx_demand_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Write a quantile sketch per meter and day, then estimate monthly load percentiles from the sketches alone."""
    sketches = output_folder(spark, "daily-sketches").write_table(
        daily_sketches(read_fleet(spark, tables))
    )
    return monthly_quantiles(sketches, ["meter_id"], LOAD_PERCENTILES)
