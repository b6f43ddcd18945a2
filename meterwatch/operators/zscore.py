"""Robust rolling z-score with a persistence rule.

A reading's residual is its deviation from the median of its trailing window. ``mad`` is the median absolute residual
over that window, with each residual measured against its own reading's median. A reading is a point anomaly if its
absolute z-score is at least ``z_thresh``, and anomalous if it is anywhere in a run of at least ``min_consecutive``
point anomalies.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.rolling import held_median, run_lengths, trailing_median
from meterwatch.operators.readings import Readings, RollingStep, compute_rolling_columns
from meterwatch.operators.series import Series
from meterwatch.parameters import ZScoreParams

Numbers = TypeVar("Numbers", np.ndarray, Column)

# The median absolute deviation of a standard normal variable, and a guard against division by zero on constant series.
MAD_SCALE_FACTOR = 0.6745
MAD_EPSILON = 1e-9

# Maximum rank error of the approximate medians, as a fraction of the window size.
RANK_TOLERANCE = 0.025

SCORE_COLUMNS = {
    "median": "double",
    "mad": "double",
    "robust_z": "double",
    "is_point_anom": "boolean",
    "is_anom": "boolean",
}


def robust_z(residual: Numbers, mad: Numbers) -> Numbers:
    return MAD_SCALE_FACTOR * residual / (mad + MAD_EPSILON)


def score_block(
    block: pa.Table,
    median_func: Callable[[np.ndarray], np.ndarray],
    params: ZScoreParams,
) -> dict[str, np.ndarray]:
    """Compute the score columns for one block, using ``median_func`` for the median of each reading's history."""
    kw = block["kw"].to_numpy()
    scores = {"median": median_func(kw)}
    residual = kw - scores["median"]
    scores["mad"] = median_func(np.abs(residual))
    scores["robust_z"] = robust_z(residual, scores["mad"])
    scores["is_point_anom"] = is_point_anom = (
        np.abs(scores["robust_z"]) >= params.z_thresh
    )
    scores["is_anom"] = is_point_anom & (
        run_lengths(is_point_anom) >= params.min_consecutive
    )
    return scores


def _score_block_exact(block: pa.Table, params: ZScoreParams) -> dict[str, np.ndarray]:
    return score_block(
        block,
        partial(
            trailing_median, window=params.window_rows, min_values=params.min_values
        ),
        params,
    )


def zscore_step(params: ZScoreParams = ZScoreParams()) -> RollingStep:
    """Build a step that scores all series with the same parameters."""
    return RollingStep(
        partial(_score_block_exact, params=params),
        SCORE_COLUMNS,
        params.rows_before,
        params.rows_after,
    )


def per_series_zscore_step() -> RollingStep:
    """Build a step that scores each series using its ``window_rows``, ``z_thresh`` and ``min_consecutive`` columns.

    Precomputed ``given_z`` and ``given_anom`` values are passed through for series that have them.
    """
    param_names = [field.name for field in fields(ZScoreParams)]

    def compute(block: pa.Table) -> dict[str, np.ndarray]:
        if "given_anom" in block.column_names and block["given_anom"][0].is_valid:
            return {
                "robust_z": block["given_z"].to_numpy(),
                "is_anom": block["given_anom"].to_numpy(),
            }
        return _score_block_exact(
            block,
            ZScoreParams(**{name: block[name][0].as_py() for name in param_names}),
        )

    rows_after = F.greatest(F.col("min_consecutive").cast("bigint") - 1, F.lit(0))
    rows_before = 2 * (F.col("window_rows").cast("bigint") - 1) + rows_after
    return RollingStep(compute, SCORE_COLUMNS, rows_before, rows_after).only(
        "robust_z", "is_anom"
    )


def approximate_zscore_step(params: ZScoreParams = ZScoreParams()) -> RollingStep:
    """Build a step that recomputes medians only every few readings, at about a third of the cost of exact scoring."""
    refresh_interval = max(int(params.window_rows * RANK_TOLERANCE), 1)

    def compute(block: pa.Table) -> dict[str, np.ndarray]:
        median_kwargs = {
            "window": params.window_rows,
            "min_values": params.min_values,
            "hold": refresh_interval,
        }
        return score_block(
            block,
            partial(held_median, first_seq=block["seq"][0].as_py(), **median_kwargs),
            params,
        )

    return RollingStep(
        compute,
        SCORE_COLUMNS,
        params.rows_before + 2 * refresh_interval,
        params.rows_after,
    )


def score_readings(readings: Readings, params: ZScoreParams = ZScoreParams()) -> Series:
    """Add ``median``, ``mad``, ``robust_z``, ``is_point_anom`` and ``is_anom`` to every reading."""
    return compute_rolling_columns(readings, zscore_step(params))
