"""Detect runs of consecutive readings that share a property (gaps and islands). A run may span an entire series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.rolling import find_run_boundaries
from meterwatch.operators.readings import (
    Readings,
    RollingStep,
    partition_series,
    compute_rolling_columns,
)
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import zscore_step
from meterwatch.parameters import ZScoreParams


def point_anomaly_runs(
    readings: Readings, params: ZScoreParams = ZScoreParams()
) -> DataFrame:
    """Split each series into alternating runs of normal readings and point anomalies, with a ``confirmed`` flag."""

    def mark_boundaries(block: pa.Table) -> dict[str, np.ndarray]:
        boundaries = find_run_boundaries(block["is_point_anom"].to_numpy())
        return {"opens_run": boundaries[:-1], "closes_run": boundaries[1:]}

    boundary_step = RollingStep(
        mark_boundaries,
        {"opens_run": "boolean", "closes_run": "boolean"},
        params.rows_before + 1,
        1,
    )
    marked = compute_rolling_columns(
        readings, zscore_step(params).only("is_point_anom"), boundary_step
    )
    runs = _runs_from_boundaries(marked, F.max("is_point_anom").alias("is_point_anom"))
    return runs.withColumn(
        "confirmed",
        F.col("is_point_anom") & (F.col("points") >= params.min_consecutive),
    )


def constant_value_runs(
    readings: Readings, id_column: str, min_points: int
) -> DataFrame:
    """Return runs of at least ``min_points`` equal ``kw`` values, each with the ``id_column`` of its first reading."""
    series = partition_series(readings, before=1, after=1)
    kw = F.col("kw")
    marked = series.with_columns(
        opens_run=~kw.eqNullSafe(F.lag(kw).over(series.window)),
        closes_run=~kw.eqNullSafe(F.lead(kw).over(series.window)),
    ).without_margins()
    if min_points > 1:
        marked = marked.where(~(F.col("opens_run") & F.col("closes_run")))
    runs = _runs_from_boundaries(
        marked,
        F.min_by(id_column, "seq").alias(f"first_{id_column}"),
        F.min(kw).alias("kw"),
    )
    long_runs = runs.where(F.col("points") >= min_points)
    return long_runs.select(
        *series.keys, f"first_{id_column}", "start_time", "end_time", "points", "kw"
    )


def with_persistence_flag(
    anomalies: Series, min_points: int | Column, min_points_bound: int
) -> Series:
    """Add ``is_anom``, which is true for rows in a run of at least ``min_points``.

    The input must contain only point anomalies, and ``min_points`` must not exceed ``min_points_bound``.
    """
    padded = anomalies.with_margins(
        max(min_points_bound - 1, 0), max(min_points_bound - 1, 0)
    )
    runs = padded.with_columns(run=F.col("seq") - F.row_number().over(padded.window))
    labelled = runs.with_columns(
        is_anom=F.count("*").over(Window.partitionBy(*runs.block_keys, "run"))
        >= min_points
    )
    return labelled.drop("run").without_margins()


def with_long_persistence_flag(anomalies: Series, min_points: Column) -> Series:
    """Like ``with_persistence_flag``, for a ``min_points`` too large for margins. Sums per-block run lengths."""
    numbered = (
        anomalies.with_running_sum("run", F.lit(1))
        .with_columns(run=F.col("seq") - F.col("run"))
        .materialize()
    )
    join_keys = [*anomalies.block_keys, "run"]
    run_length = (
        F.sum("count")
        .over(Window.partitionBy(*anomalies.keys, "run"))
        .alias("run_points")
    )
    lengths_df = numbered.rows.groupBy(join_keys).count().select(*join_keys, run_length)
    labelled_df = numbered.rows.join(lengths_df.hint("merge"), join_keys).withColumn(
        "is_anom", F.col("run_points") >= min_points
    )
    return anomalies.with_rows(labelled_df.drop("run", "run_points"))


def _runs_from_boundaries(marked: Series, *aggregates: Column) -> DataFrame:
    """Aggregate each run from its first and last rows only, to avoid shuffling the rows in between."""
    boundaries = marked.where(F.col("opens_run") | F.col("closes_run"))
    numbered = boundaries.with_running_sum("run_id", F.col("opens_run").cast("bigint"))
    return numbered.rows.groupBy(*marked.keys, "run_id").agg(
        *aggregates,
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        (F.max("seq") - F.min("seq") + 1).alias("points"),
    )
