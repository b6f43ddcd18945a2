"""Infer the cadence (reporting interval) of each series and detect gaps in its readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.clock import MICROS_PER_MINUTE
from meterwatch.operators.percentiles import median_from_counts
from meterwatch.operators.series import Series

# Fallback cadence for series too short to infer one, and the maximum gap (in cadences) between adjacent readings.
DEFAULT_CADENCE_MINUTES = 15.0
MAX_ADJACENT_GAP_CADENCES = 1.5

# The approximate cadence has a relative rank error of at most 1/1000.
SKETCH_ACCURACY = 1000


def filter_with_cadence(series: Series, condition: Column) -> Series:
    """Filter rows by ``condition`` and add ``cadence_us``, the median gap of the unfiltered series.

    The input is computed once and never materialized: one aggregation keeps matching rows and counts the rest by gap.
    """
    payload_cols = [
        name for name in series.rows.columns if name not in (*series.keys, "gap_us")
    ]
    counts = _gap_counts(
        series, F.when(condition, F.struct(*payload_cols)).alias("chosen")
    )
    filtered = counts.rows.where(F.col("chosen").isNotNull()).select(
        *series.keys, "gap_us", "chosen.*"
    )
    return with_cadence(series.with_rows(filtered), counts)


def cadence_table(series: Series) -> DataFrame:
    """Return the number of ``readings`` and the exact cadence (``freq_minutes``) for each series."""
    counts = _gap_counts(series)
    medians = median_from_counts(counts, "gap_us", "cadence_us")
    joined = counts.per_series(readings=F.sum("count")).join(
        medians.hint("merge"), list(series.keys), "left"
    )
    return joined.select(
        *series.keys,
        "readings",
        (_cadence_or_default("cadence_us") / MICROS_PER_MINUTE).alias("freq_minutes"),
    )


def approximate_cadence_table(series: Series) -> DataFrame:
    """Return the number of ``gaps`` for each series, and ``freq_minutes`` estimated from a bounded-size sketch."""
    estimate = _cadence_or_default(F.percentile_approx("gap_us", 0.5, SKETCH_ACCURACY))
    return series.per_series(
        gaps=F.count("gap_us"), freq_minutes=estimate / MICROS_PER_MINUTE
    )


def find_gaps(series: Series) -> DataFrame:
    """Return one row per pair of consecutive readings more than ``MAX_ADJACENT_GAP_CADENCES`` cadences apart."""
    materialized = series.keep("ts", "gap_us").materialize()
    gap = F.col("gap_us")
    gap_ends = with_cadence(materialized, _gap_counts(materialized)).where(
        gap > MAX_ADJACENT_GAP_CADENCES * F.col("cadence_us")
    )
    return gap_ends.rows.select(
        *series.keys,
        (F.col("ts") - F.lit(timedelta(microseconds=1)) * gap).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (gap / MICROS_PER_MINUTE).alias("gap_minutes"),
        (F.col("cadence_us") / MICROS_PER_MINUTE).alias("freq_minutes"),
    )


def _gap_counts(series: Series, *extra_group_cols: Column) -> Series:
    return series.with_rows(
        series.rows.groupBy(*series.keys, "gap_us", *extra_group_cols).count()
    ).materialize()


def with_cadence(series: Series, gap_counts: Series) -> Series:
    """Add ``cadence_us``, the median gap, computed from the ``count`` of each ``gap_us`` per series."""
    medians = median_from_counts(gap_counts, "gap_us", "cadence_us")
    return series.attach(medians, "left").with_columns(
        cadence_us=_cadence_or_default("cadence_us")
    )


def _cadence_or_default(cadence_us: Column | str) -> Column:
    return F.coalesce(cadence_us, F.lit(DEFAULT_CADENCE_MINUTES * MICROS_PER_MINUTE))
