"""Aggregations of z-score results by meter, day, hour and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.clock import month_start
from meterwatch.operators.events import EVENT_INPUT_COLUMNS, group_events
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.series import Series


def build_scorecard(points: Series, meters: DataFrame) -> DataFrame:
    """Return anomaly metrics for every meter that is registered or has a reading."""
    points = points.keep(*EVENT_INPUT_COLUMNS).materialize()
    reading_counts = points.per_series(
        readings=F.count("*"),
        scored_rows=F.count("robust_z"),
        anomalous_points=F.count_if("is_anom"),
    )
    event_stats = (
        group_events(points)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("events"),
            F.sum("duration_minutes").alias("anomaly_minutes"),
            F.max("end_time").alias("last_event_end"),
        )
    )
    reading_stats = reading_counts.withColumn(
        "anomaly_share", F.try_divide("anomalous_points", "scored_rows")
    )
    meter_stats = reading_stats.join(event_stats.hint("merge"), "meter_id", "left")
    scorecard = meters.select("meter_id", "site_id").join(
        meter_stats, "meter_id", "full"
    )
    return scorecard.fillna(
        0, ["readings", "scored_rows", "anomalous_points", "events", "anomaly_minutes"]
    )


def aggregate_by_day_and_load_kind(points: Series, meters: DataFrame) -> DataFrame:
    """Count readings, anomalies and event starts per day and load kind. Null or blank kinds become "unknown"."""
    points = points.keep(*EVENT_INPUT_COLUMNS).materialize()
    readings = points.rows.select("meter_id", "ts", "is_anom")
    event_starts = group_events(points).select(
        "meter_id", F.col("start_time").alias("ts"), "event_id"
    )
    daily_counts = (
        readings.unionByName(event_starts, allowMissingColumns=True)
        .groupBy("meter_id", F.col("ts").cast("date").alias("reading_date"))
        .agg(
            F.count("is_anom").alias("rows"),
            F.count_if("is_anom").alias("flagged"),
            F.count("event_id").alias("begun"),
        )
    )
    load_kind = F.coalesce(
        F.nullif(F.lower(F.trim("load_kind")), F.lit("")), F.lit("unknown")
    )
    enriched_counts = daily_counts.join(
        with_join_hint(meters.select("meter_id", "load_kind")), "meter_id", "left"
    )
    return enriched_counts.groupBy("reading_date", load_kind.alias("load_kind")).agg(
        F.sum("rows").alias("readings"),
        F.count("*").alias("meters_reporting"),
        F.sum("flagged").alias("anomalous_points"),
        F.count_if(F.col("flagged") > 0).alias("meters_affected"),
        F.sum("begun").alias("events_started"),
    )


def recurring_hours(points: Series, min_days: int) -> DataFrame:
    """Return the hours of the day at which a series has point anomalies on at least ``min_days`` dates."""
    z = F.col("robust_z")
    is_point_anom = F.col("is_point_anom")
    hourly_counts = (
        points.rows.where(z.isNotNull())
        .groupBy(
            *points.keys, F.hour("ts").alias("hour_of_day"), F.col("ts").cast("date")
        )
        .agg(
            F.count_if(is_point_anom & (z > 0)).alias("high"),
            F.count_if(is_point_anom & (z < 0)).alias("low"),
        )
    )
    hour_of_day_stats = hourly_counts.groupBy(*points.keys, "hour_of_day").agg(
        F.count("*").alias("days_scored"),
        F.count_if(F.col("high") + F.col("low") > 0).alias("days_flagged"),
        F.sum("high").alias("high_points"),
        F.sum("low").alias("low_points"),
    )
    return hour_of_day_stats.where(F.col("days_flagged") >= min_days)


def monthly_peaks(points: Series) -> DataFrame:
    """Return the earliest peak reading per series and month, along with the peak excluding point anomalies."""
    peak = F.max_by(F.struct("ts", "is_point_anom"), F.struct("kw", -F.col("seq")))
    return points.rows.groupBy(
        *points.keys, month_start(F.col("ts")).alias("month_start")
    ).agg(
        F.max("kw").alias("peak_kw"),
        peak["ts"].alias("peak_time"),
        peak["is_point_anom"].alias("peak_is_anomaly"),
        F.max(F.when(~F.col("is_point_anom"), F.col("kw"))).alias("normal_peak_kw"),
    )
