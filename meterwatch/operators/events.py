"""Sessionize flagged readings into events. Unlike runs, which use row order, events are split by time gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.clock import MICROS_PER_MINUTE, micros_between
from meterwatch.operators.cadence import MAX_ADJACENT_GAP_CADENCES, filter_with_cadence
from meterwatch.operators.series import Series

Minutes = float | Column | None

EVENT_INPUT_COLUMNS = ("ts", "gap_us", "kw", "robust_z", "is_anom")
EVENT_COLUMNS_DDL = (
    "start_time timestamp_ntz, end_time timestamp_ntz, points bigint, max_value double, min_value double, "
    "mean_value double, max_abs_z double, duration_minutes double"
)


def label_events(
    points: Series,
    flag: Column | str = "is_anom",
    freq_minutes: Minutes = None,
    max_gap_minutes: Minutes = None,
) -> Series:
    """Return the flagged rows with a zero-based ``event_id`` per series and the effective ``cadence_us``.

    A new event starts when a flagged row is more than ``max_gap_minutes`` after the previous one. Both settings may
    be columns. If None or null, the cadence is inferred from all ``points`` and the maximum gap is 1.5 cadences.
    """
    freq_us = _minutes_to_micros(freq_minutes)
    is_flagged = F.col(flag) if isinstance(flag, str) else flag
    if isinstance(freq_minutes, (int, float)):
        flagged = points.where(is_flagged).with_columns(cadence_us=freq_us)
    else:
        flagged = filter_with_cadence(points, is_flagged).with_columns(
            cadence_us=F.coalesce(freq_us, "cadence_us")
        )
    return assign_event_ids(flagged, max_gap_minutes)


def assign_event_ids(flagged: Series, max_gap_minutes: Minutes = None) -> Series:
    """Add ``event_id`` to flagged rows. Requires a ``cadence_us`` column."""
    numbered = with_event_starts(flagged, max_gap_minutes).with_running_sum(
        "event_id", F.col("opens_event").cast("int")
    )
    return numbered.with_columns(event_id=F.col("event_id") - 1)


def with_event_starts(flagged: Series, max_gap_minutes: Minutes = None) -> Series:
    """Add ``opens_event`` to flagged rows, which is sufficient to count events. Requires a ``cadence_us`` column."""
    max_gap = F.coalesce(
        _minutes_to_micros(max_gap_minutes),
        MAX_ADJACENT_GAP_CADENCES * F.col("cadence_us"),
    )
    gap = micros_between(F.col("previous_ts"), F.col("ts"))
    return flagged.with_earlier_max("previous_ts", F.col("ts")).with_columns(
        opens_event=gap.isNull() | (gap > max_gap)
    )


def count_events(flagged: Series) -> DataFrame:
    """Count the flagged rows (``points``) and ``events`` per series. Requires a ``cadence_us`` column.

    Each block is aggregated independently; its summary row determines whether it continues an earlier block's event.
    """

    def exceeds_max_gap(earlier: Column, later: str) -> Column:
        return micros_between(
            earlier, F.col(later)
        ) > MAX_ADJACENT_GAP_CADENCES * F.col("cadence_us")

    marked = flagged.rows.withColumn(
        "opens_event", exceeds_max_gap(F.lag("ts").over(flagged.window), "ts")
    )
    block_stats = marked.groupBy(*flagged.block_keys, "cadence_us").agg(
        F.count("*").alias("points"),
        F.count_if("opens_event").alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy(*flagged.keys).orderBy("block")
    )
    opens_event = F.coalesce(exceeds_max_gap(previous_ts, "first_ts"), F.lit(True))
    block_counts = flagged.with_rows(
        block_stats.withColumn("events", F.col("events") + opens_event.cast("int"))
    )
    return block_counts.per_series(points=F.sum("points"), events=F.sum("events"))


def summarise_events(labelled: Series, *extra_aggregates: Column) -> DataFrame:
    """Aggregate flagged rows to one row per event, with any ``extra_aggregates``. A single point lasts one cadence."""
    severity = (
        F.abs("robust_z")
        if "robust_z" in labelled.rows.columns
        else F.lit(None).cast("double")
    )
    span_us = micros_between(F.min("ts"), F.max("ts"))
    return labelled.rows.groupBy(*labelled.keys, "event_id").agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count("*").alias("points"),
        F.max("kw").alias("max_value"),
        F.min("kw").alias("min_value"),
        F.avg("kw").alias("mean_value"),
        F.max(severity).alias("max_abs_z"),
        (span_us / MICROS_PER_MINUTE + F.max("cadence_us") / MICROS_PER_MINUTE).alias(
            "duration_minutes"
        ),
        *extra_aggregates,
    )


def group_events(
    points: Series,
    flag: Column | str = "is_anom",
    freq_minutes: Minutes = None,
    max_gap_minutes: Minutes = None,
) -> DataFrame:
    """Build the events table from ``points``. The input is scanned once, and only flagged rows are shuffled."""
    return summarise_events(label_events(points, flag, freq_minutes, max_gap_minutes))


def _minutes_to_micros(minutes: Minutes) -> Column:
    # Round to the nanosecond so that floating-point error does not leave 4.1 minutes just under 246 seconds.
    return F.rint(F.lit(minutes).cast("double") * (MICROS_PER_MINUTE * 1000)) / 1000
