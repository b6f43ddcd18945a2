"""Monthly load quantiles estimated from daily sketches to avoid rescanning the readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.clock import month_start
from meterwatch.operators.readings import Readings

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size retains about 3,000 values with about 0.3% rank error.
SKETCH_SIZE = 1024


def daily_sketches(readings: Readings) -> DataFrame:
    """Return the ``readings`` count and a mergeable KLL ``sketch`` of the values per series and ``reading_date``."""
    rows = readings.rows if readings.repeats_stay else readings.rows.distinct()
    return rows.groupBy(
        *readings.keys, F.col("ts").cast("date").alias("reading_date")
    ).agg(
        F.count("*").alias("readings"),
        F.kll_sketch_agg_double("kw", SKETCH_SIZE).alias("sketch"),
    )


def monthly_quantiles(
    sketches: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Merge daily sketches to estimate ``kw`` per series, month and percentile (``pct``)."""
    monthly_sketches = sketches.groupBy(
        *keys, month_start(F.col("reading_date")).alias("month_start")
    ).agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    values = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), values.alias("kw"))
    )
    return monthly_sketches.select(*keys, "month_start", "readings", quantiles).select(
        *keys, "month_start", "pct", "readings", "kw"
    )
