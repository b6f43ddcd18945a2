"""Z-score anomaly reports for charts, dashboards, site summaries and event analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwatch.operators.events import group_events
from meterwatch.operators.series import Series
from meterwatch.operators.zscore import score_readings
from meterwatch.reports import charts, event_details, fleet, sites
from meterwatch.sources.feed import READING_KEY_COLUMNS, read_fleet
from meterwatch.sources.tables import read_table
from meterwatch.storage.workspace import output_folder


def anomaly_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Return each meter's full load curve, with a marker and event ID on every anomalous reading."""
    labeled_points = charts.with_event_numbers(_score_fleet(spark, tables))
    curve = charts.curve_with_markers(
        labeled_points, "reading_id", "meter_id", "event_id"
    )
    return curve.select(*READING_KEY_COLUMNS, "value", "anomaly_value", "event_id")


def chart_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each meter's load curve to 2,100 pixel columns, preserving peaks, dips and anomalies."""
    return charts.pixel_envelope(_score_fleet(spark, tables))


def anomaly_charts(spark: SparkSession, tables: str) -> DataFrame:
    """Render each meter's load curve as an SVG chart, with anomalies marked in red."""
    return charts.pictures(_score_fleet(spark, tables))


def meter_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Return anomaly metrics per meter, including meters with no readings or too little history to score."""
    return fleet.build_scorecard(
        _score_fleet(spark, tables), _read_meters(spark, tables)
    )


def daily_fleet_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings, anomalies and new events per day and load kind for a fleet dashboard."""
    return fleet.aggregate_by_day_and_load_kind(
        _score_fleet(spark, tables), _read_meters(spark, tables)
    )


def recurring_anomaly_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Find hours of the day when a meter is flagged on three or more dates, suggesting a schedule (e.g. defrosting)."""
    return fleet.recurring_hours(_score_fleet(spark, tables), min_days=3)


def monthly_peak_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Return each meter's monthly peak demand, whether it was anomalous, and the peak excluding anomalies."""
    return fleet.monthly_peaks(_score_fleet(spark, tables))


def site_peak_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Write each site's 15-minute peak demand, summed across meters with different reporting intervals."""
    demand = sites.site_demand(read_fleet(spark, tables), _read_meters(spark, tables))
    return output_folder(spark, "site-demand").write_table(demand)


def site_demand_events(spark: SparkSession, tables: str) -> DataFrame:
    """Detect events in each site's total demand rather than in individual meters."""
    demand = sites.site_demand(read_fleet(spark, tables), _read_meters(spark, tables))
    return group_events(score_readings(sites.site_series(demand)))


def top_site_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most severe events per site for triage."""
    return sites.top_events_per_site(
        group_events(_score_fleet(spark, tables)),
        _read_meters(spark, tables),
        per_site=3,
    )


def site_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each site's overlapping meter events into incidents to distinguish outages from single-machine faults."""
    return sites.merge_events_into_incidents(
        group_events(_score_fleet(spark, tables)), _read_meters(spark, tables)
    )


def event_energy_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each event as surge, drop or mixed, and compute its kWh above and below the baseline."""
    return event_details.energy_impact(_score_fleet(spark, tables))


def event_context(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event's readings plus the 8 before and after it for manual review."""
    context = event_details.readings_around_events(_score_fleet(spark, tables), rows=8)
    position_columns = ("meter_id", "event_id", "reading_id", "offset_rows", "phase")
    return context.select(
        *position_columns, "ts", F.col("kw").alias("value"), "median", "robust_z"
    )


def cluster_events(spark: SparkSession, tables: str) -> DataFrame:
    """Group the fleet's events into five clusters by duration, severity and direction for bulk triage."""
    return event_details.event_kinds(_score_fleet(spark, tables), clusters=5, seed=42)


def _score_fleet(spark: SparkSession, tables: str) -> Series:
    return score_readings(read_fleet(spark, tables))


def _read_meters(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "meters")
