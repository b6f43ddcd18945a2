"""Exact percentiles per series.

The built-in aggregate holds all distinct values of a series in one task, so long series use distributed ranking.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.operators.ordering import GroupSizes, unbounded_window
from meterwatch.operators.series import Series
from meterwatch.storage.workspace import materialize


def local_percentile(values: np.ndarray, percent: float) -> float:
    """Compute a percentile of an in-memory array. The result is identical to that of ``exact_percentile``."""
    position = percent * (len(values) - 1) / 100
    low, high = np.sort(values)[[math.floor(position), math.ceil(position)]]
    return low + (high - low) * (position - math.floor(position))


def exact_percentile(
    series: Series, value_column: str, percent: float | Column, output_column: str
) -> DataFrame:
    """Compute a linearly interpolated percentile for each materialized series. ``percent`` may vary by series."""
    sizes = series.sizes
    order = (value_column, *series.order)
    values_df = series.rows.select(
        *series.keys, *order, F.lit(percent).alias("percent")
    )
    window = Window.partitionBy(*series.keys).orderBy(value_column)
    rank_columns = {
        "rank": F.row_number().over(window),
        "group_rows": F.count("*").over(unbounded_window(window)),
    }
    ranked_df = sizes.short_rows(values_df).withColumns(rank_columns)
    if series.is_split:
        ranked_df = ranked_df.unionByName(
            sizes.number_long(sizes.long_rows(values_df), order, "rank")
        )
    return _interpolate(
        series.with_rows(ranked_df),
        value_column,
        F.col("percent"),
        F.lit(1),
        output_column,
    )


def median_from_counts(
    counts: Series, value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median per series, using ``count`` as each value's frequency. All-null series are omitted."""
    counts = counts.where(F.col(value_column).isNotNull())
    if counts.is_split:
        merged_df = materialize(
            counts.rows.groupBy(*counts.keys, value_column).agg(
                F.sum("count").alias("count")
            )
        )
        counts = Series.in_order(
            merged_df, GroupSizes.of(merged_df, counts.keys), [value_column]
        )
    # Even for a long series, the distinct values usually fit in one block.
    if not counts.is_split:
        return counts.per_series(
            **{output_column: F.percentile(value_column, 0.5, F.col("count"))}
        )
    ranked = counts.with_running_sum("rank", F.col("count"), total="group_rows")
    return _interpolate(ranked, value_column, F.lit(50), F.col("count"), output_column)


def _interpolate(
    ranked: Series,
    value_column: str,
    percent: Column,
    weight: Column,
    output_column: str,
) -> DataFrame:
    # Each row covers the zero-based sorted positions ``rank - weight`` through ``rank - 1``.
    position = percent * (F.col("group_rows") - 1) / 100
    neighbours = ranked.where(
        (F.col("rank") > F.floor(position))
        & (F.col("rank") - weight <= F.ceil(position))
    )
    low = F.min(value_column)
    high = F.max(value_column)
    return neighbours.per_series(
        **{output_column: low + (high - low) * F.max(position - F.floor(position))}
    )
