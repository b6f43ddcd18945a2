"""Site-level reports: total demand, most severe events, and incidents of overlapping events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.functions.clock import quarter_hour
from meterwatch.operators.joins import with_join_hint
from meterwatch.operators.ordering import GroupSizes
from meterwatch.operators.readings import Readings
from meterwatch.operators.series import Series
from meterwatch.storage.workspace import materialize


def join_sites(df: DataFrame, meters: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``site_id`` and ``extra_cols`` from the meters table, dropping rows whose meter has no site."""
    meter_sites = meters.where(F.col("site_id").isNotNull()).select(
        "meter_id", "site_id", *extra_cols
    )
    return df.join(with_join_hint(meter_sites), "meter_id")


def site_demand(readings: Readings, meters: DataFrame) -> DataFrame:
    """Sum meter peaks per site and quarter hour. Duplicates cannot change a peak, so no deduplication is needed."""
    slot = quarter_hour(F.col("ts")).alias("slot_start")
    peaks = readings.rows.groupBy("meter_id", slot).agg(F.max("kw").alias("peak"))
    peaks_with_site = join_sites(peaks, meters)
    return peaks_with_site.groupBy("site_id", "slot_start").agg(
        F.round(F.sum("peak"), 6).alias("kw"), F.count("*").alias("meters_reporting")
    )


def site_series(demand: DataFrame) -> Readings:
    """Convert a site demand table to one time series per site."""
    return Readings(
        materialize(demand.select("site_id", F.col("slot_start").alias("ts"), "kw")),
        ("site_id",),
    )


def top_events_per_site(
    events: DataFrame, meters: DataFrame, per_site: int
) -> DataFrame:
    """Return each site's most severe events. Spark also applies the limit before the shuffle, which avoids skew."""
    severity_window = Window.partitionBy("site_id").orderBy(
        F.desc("max_abs_z"), "meter_id", "event_id"
    )
    ranked = join_sites(events, meters, "meter_name").withColumn(
        "severity_rank", F.row_number().over(severity_window)
    )
    return ranked.where(F.col("severity_rank") <= per_site).select(
        "site_id",
        "severity_rank",
        "meter_id",
        "meter_name",
        "event_id",
        "start_time",
        "duration_minutes",
        "max_abs_z",
    )


def merge_events_into_incidents(events: DataFrame, meters: DataFrame) -> DataFrame:
    """Merge overlapping events per site. An event that starts after all earlier ones end begins a new incident."""
    intervals = materialize(
        join_sites(
            events.select(
                "meter_id", "event_id", "start_time", "end_time", "max_abs_z"
            ),
            meters,
        )
    )
    by_start = Series.in_order(
        intervals,
        GroupSizes.of(intervals, ["site_id"]),
        ["start_time", "meter_id", "event_id"],
    )
    is_new_incident = F.coalesce(
        F.col("start_time") > F.col("busy_until"), F.lit(False)
    ).cast("int")
    numbered = by_start.with_earlier_max(
        "busy_until", F.col("end_time")
    ).with_running_sum("incident_id", is_new_incident)
    return numbered.rows.groupBy("site_id", "incident_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count("*").alias("events"),
        F.count_distinct("meter_id").alias("meters_affected"),
        F.max("max_abs_z").alias("max_abs_z"),
    )
