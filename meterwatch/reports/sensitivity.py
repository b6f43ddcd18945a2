"""Sensitivity of the z-score detector to its parameters and to fault magnitude."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.operators.cadence import filter_with_cadence
from meterwatch.operators.events import count_events, with_event_starts
from meterwatch.operators.ordering import unbounded_window
from meterwatch.operators.readings import (
    Readings,
    apply_rolling_steps,
    partition_series,
    compute_rolling_columns,
)
from meterwatch.operators.runs import with_persistence_flag
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import zscore_step
from meterwatch.parameters import ZScoreParams
from meterwatch.session import create_local_dataframe

# Each injected fault spans 4 readings, starting at offset 300 in every 500.
FAULT_PERIOD = 500
FAULT_OFFSET = 300
FAULT_ROWS = 4


def alarms_by_rule(
    points: Series, thresholds: Sequence[int], run_lengths: Sequence[int]
) -> DataFrame:
    """Count fleet-wide anomalous points, events and affected series for each threshold and minimum run length.

    Neither parameter affects the scores, so they are reused and rows below the lowest threshold are filtered out early.
    """
    abs_z = F.abs("robust_z")
    candidates = filter_with_cadence(
        points.keep("ts", "gap_us", "robust_z"), abs_z >= min(thresholds)
    )
    outliers = candidates.fan_out("z_thresh", thresholds).where(
        abs_z >= F.col("z_thresh")
    )
    by_rule = outliers.fan_out("min_consecutive", run_lengths)
    flagged = with_persistence_flag(by_rule, F.col("min_consecutive"), max(run_lengths))
    counts = count_events(flagged.where("is_anom"))
    rules = create_local_dataframe(
        counts.sparkSession,
        product(thresholds, run_lengths),
        "z_thresh int, min_consecutive int",
    )
    return (
        rules.unionByName(counts, allowMissingColumns=True)
        .groupBy(rules.columns)
        .agg(
            F.sum("points").alias("anomalous_points"),
            F.sum("events").alias("events"),
            F.count("points").alias("meters_affected"),
        )
        .fillna(0)
    )


def alarms_by_window(
    readings: Readings, windows: Sequence[int], baseline: ZScoreParams = ZScoreParams()
) -> DataFrame:
    """Count scored rows, anomalous points and events per series and window size.

    ``shared_points`` counts the anomalies that ``baseline`` also flags. All window sizes are scored with a single
    shuffle of the readings.
    """
    steps = [
        zscore_step(replace(baseline, window_rows=window)).only(
            "robust_z", "is_anom", suffix=f"_{window}"
        )
        for window in sorted({*windows, baseline.window_rows})
    ]
    points = compute_rolling_columns(readings, *steps).materialize()

    def select_by_window(name: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("window_rows") == window, F.col(f"{name}_{window}"))
                for window in windows
            )
        )

    point_counts = points.fan_out("window_rows", windows).per_series(
        scored_rows=F.count(select_by_window("robust_z")),
        anomalous_points=F.count_if(select_by_window("is_anom")),
    )
    in_any_window = reduce(
        operator.or_, (F.col(f"is_anom_{window}") for window in windows)
    )
    flagged = (
        filter_with_cadence(points, in_any_window)
        .fan_out("window_rows", windows)
        .where(select_by_window("is_anom"))
    )
    event_counts = with_event_starts(flagged).per_series(
        events=F.count_if("opens_event"),
        shared_points=F.count_if(f"is_anom_{baseline.window_rows}"),
    )
    return point_counts.join(
        event_counts.hint("merge"), list(flagged.keys), "left"
    ).fillna(0, ["events", "shared_points"])


def recall_by_fault_size(
    readings: Readings, levels: Sequence[int], params: ZScoreParams = ZScoreParams()
) -> DataFrame:
    """Inject faults by scaling short segments of each series to ``level_percent`` of their load, and measure recall."""
    series = partition_series(
        readings, params.rows_before, params.rows_after + FAULT_ROWS - 1
    )
    fault_pos = (F.col("seq") - 1) % FAULT_PERIOD - FAULT_OFFSET
    last_seq = F.max("seq").over(unbounded_window(series.window))
    in_complete_fault = fault_pos.between(0, FAULT_ROWS - 1) & (
        F.col("seq") - fault_pos + FAULT_ROWS - 1 <= last_seq
    )
    labelled = series.keep(
        "kw", F.when(in_complete_fault, F.col("seq") - fault_pos).alias("fault")
    )
    scale_factor = F.when(
        F.col("fault").isNotNull(), F.col("level_percent") / 100
    ).otherwise(1.0)
    with_faults = labelled.fan_out("level_percent", levels).with_columns(
        kw=F.col("kw") * scale_factor
    )
    scored = apply_rolling_steps(
        with_faults, zscore_step(params).only("is_anom")
    ).where(F.col("fault").isNotNull())
    faults = scored.rows.groupBy(*scored.keys, "fault").agg(
        F.max("is_anom").alias("is_detected")
    )
    return faults.groupBy(*scored.keys).agg(
        F.count("*").alias("faults"),
        F.count_if("is_detected").alias("detected"),
        F.avg(F.col("is_detected").cast("int")).alias("recall"),
    )
