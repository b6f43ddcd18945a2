"""DuckDB reference SQL for the raw feed queries."""

from meterwatch.queries.common_sql import READINGS, with_cadence, with_runs

CLEAN_READINGS = f"SELECT reading_id, meter_id, ts, kw, seq, gap_us / 6e7 AS gap_minutes FROM {with_cadence(READINGS)}"

READING_QUALITY_REPORT = """
    WITH marked AS (SELECT *, ts IS NOT NULL AND coalesce(isfinite(kw), false) AS is_usable FROM meter_readings)
    SELECT meter_id, count(*) AS raw_rows, count(*) - count(DISTINCT reading_id) AS redelivered,
           count(DISTINCT reading_id) FILTER (ts IS NULL) AS no_time,
           count(DISTINCT reading_id) FILTER (ts IS NOT NULL AND NOT is_usable) AS no_value,
           count(DISTINCT reading_id) FILTER (is_usable) AS usable,
           usable - count(DISTINCT ts) FILTER (is_usable) AS repeated_times,
           count(DISTINCT reading_id) FILTER (is_usable AND received_at > ts + INTERVAL 2 HOUR) AS late,
           usable >= 96 AS has_features, usable >= 133 AS has_zscore
    FROM marked GROUP BY meter_id"""

METER_CADENCE = f"""
    SELECT meter_id, count(*) AS readings, max(cadence_us) / 6e7 AS freq_minutes
    FROM {with_cadence(READINGS)} GROUP BY meter_id"""

READING_GAPS = f"""
    SELECT meter_id, ts - to_microseconds(gap_us) AS gap_start, ts AS gap_end,
           gap_us / 6e7 AS gap_minutes, cadence_us / 6e7 AS freq_minutes
    FROM {with_cadence(READINGS)} WHERE gap_us > 1.5e0 * cadence_us"""

STUCK_METER_RUNS = f"""
    SELECT meter_id, arg_min(reading_id, seq) AS first_reading_id, min(ts) AS start_time, max(ts) AS end_time,
           count(*) AS points, min(kw) AS kw
    FROM {with_runs(READINGS, "kw")} WHERE run_points >= 8 GROUP BY meter_id, run_id"""
