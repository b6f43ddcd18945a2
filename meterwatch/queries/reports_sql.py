"""DuckDB reference queries for the z-score anomaly reports."""

from meterwatch.queries.common_sql import (
    EVENTS,
    POINTS,
    READINGS,
    events,
    label_events,
    with_flags,
    with_scores,
)

ANOMALY_OVERLAY = f"""
    SELECT reading_id, r.meter_id, r.ts, r.kw AS value, a.kw AS anomaly_value, a.event_id
    FROM {READINGS} r LEFT JOIN {label_events(POINTS)} a USING (reading_id)"""

CHART_ENVELOPE = f"""
    WITH placed AS (
        SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER meter))::HUGEINT AS elapsed,
               epoch_us(max(ts) OVER meter) - epoch_us(min(ts) OVER meter) AS span
        FROM {POINTS} WINDOW meter AS (PARTITION BY meter_id))
    SELECT meter_id, (CASE WHEN span = 0 THEN 0 ELSE least(2100 * elapsed // span, 2099) END)::INT AS pixel,
           min(ts) AS start_time, count(*) AS readings, min(kw) AS min_kw, max(kw) AS max_kw,
           count(*) FILTER (is_anom) AS anomalous_points,
           min(kw) FILTER (is_anom) AS min_anomaly_kw, max(kw) FILTER (is_anom) AS max_anomaly_kw
    FROM placed GROUP BY ALL"""

METER_SCORECARD = f"""
    WITH scores AS (
        SELECT meter_id, count(*) AS n, count(robust_z) AS scored, count(*) FILTER (is_anom) AS flagged
        FROM {POINTS} GROUP BY meter_id),
    found AS (
        SELECT meter_id, count(*) AS bursts, sum(duration_minutes) AS lasted, max(end_time) AS last_event_end
        FROM {EVENTS} GROUP BY meter_id)
    SELECT meter_id, site_id, coalesce(n, 0) AS readings, coalesce(scored, 0) AS scored_rows,
           coalesce(flagged, 0) AS anomalous_points, flagged / nullif(scored, 0) AS anomaly_share,
           coalesce(bursts, 0) AS events, coalesce(lasted, 0) AS anomaly_minutes, last_event_end
    FROM meters FULL JOIN scores USING (meter_id) LEFT JOIN found USING (meter_id)"""

DAILY_FLEET_ANOMALIES = f"""
    WITH scored AS MATERIALIZED {POINTS},
    openers AS (SELECT arg_min(reading_id, seq) AS opener FROM {label_events("scored")} GROUP BY meter_id, event_id)
    SELECT ts::DATE AS reading_date, coalesce(nullif(lower(trim(load_kind, ' ')), ''), 'unknown') AS load_kind,
           count(*) AS readings, count(DISTINCT meter_id) AS meters_reporting,
           count(*) FILTER (is_anom) AS anomalous_points, count(DISTINCT meter_id) FILTER (is_anom) AS meters_affected,
           count(opener) AS events_started
    FROM scored LEFT JOIN meters USING (meter_id) LEFT JOIN openers ON opener = reading_id GROUP BY 1, 2"""

RECURRING_ANOMALY_HOURS = f"""
    SELECT meter_id, hour(ts)::INT AS hour_of_day, count(DISTINCT ts::DATE) AS days_scored,
           count(DISTINCT ts::DATE) FILTER (is_point_anom) AS days_flagged,
           count(*) FILTER (is_point_anom AND robust_z > 0) AS high_points,
           count(*) FILTER (is_point_anom AND robust_z < 0) AS low_points
    FROM {POINTS} WHERE robust_z IS NOT NULL GROUP BY 1, 2 HAVING days_flagged >= 3"""

MONTHLY_PEAK_DEMAND = f"""
    SELECT meter_id, date_trunc('month', ts)::DATE AS month_start, max(kw) AS peak_kw,
           first(ts ORDER BY kw DESC, seq) AS peak_time, first(is_point_anom ORDER BY kw DESC, seq) AS peak_is_anomaly,
           max(kw) FILTER (NOT is_point_anom) AS normal_peak_kw
    FROM {POINTS} GROUP BY 1, 2"""

SITE_PEAK_DEMAND = f"""
    SELECT site_id, slot_start, round(sum(peak), 6) AS kw, count(*) AS meters_reporting
    FROM (SELECT site_id, meter_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, max(kw) AS peak
          FROM {READINGS} JOIN meters USING (meter_id) WHERE site_id IS NOT NULL GROUP BY ALL)
    GROUP BY site_id, slot_start"""

_SITE_SERIES = f"""(
    SELECT site_id, slot_start AS ts, kw, row_number() OVER (PARTITION BY site_id ORDER BY slot_start) AS seq
    FROM ({SITE_PEAK_DEMAND}))"""
SITE_DEMAND_EVENTS = f"SELECT * FROM {events(with_flags(with_scores(_SITE_SERIES, 'site_id'), 'site_id'), 'site_id')}"

_SITE_EVENTS = (
    f"(SELECT * FROM {EVENTS} JOIN meters USING (meter_id) WHERE site_id IS NOT NULL)"
)

TOP_SITE_EVENTS = f"""
    SELECT site_id,
           (row_number() OVER (PARTITION BY site_id ORDER BY max_abs_z DESC, meter_id, event_id))::INT AS severity_rank,
           meter_id, meter_name, event_id, start_time, duration_minutes, max_abs_z
    FROM {_SITE_EVENTS} QUALIFY severity_rank <= 3"""

SITE_INCIDENTS = f"""
    WITH spans AS MATERIALIZED {_SITE_EVENTS},
    openings AS (
        SELECT site_id, opened, row_number() OVER (PARTITION BY site_id ORDER BY opened) - 1 AS incident_id
        FROM (SELECT DISTINCT site_id, start_time AS opened FROM spans e WHERE NOT EXISTS (
            FROM spans o WHERE o.site_id = e.site_id AND o.start_time < e.start_time AND o.end_time >= e.start_time)))
    SELECT e.site_id, incident_id, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS events,
           count(DISTINCT meter_id) AS meters_affected, max(max_abs_z) AS max_abs_z
    FROM spans e ASOF JOIN openings o ON e.site_id = o.site_id AND e.start_time >= o.opened
    GROUP BY e.site_id, incident_id"""

EVENT_ENERGY_IMPACT = f"""
    SELECT meter_id, event_id, min(ts) AS start_time,
           CASE WHEN bool_and(kw > median) THEN 'surge' WHEN bool_and(kw < median) THEN 'drop' ELSE 'mixed' END
               AS direction,
           sum(greatest(kw - median, 0) * cadence_us / 36e8) AS excess_kwh,
           sum(greatest(median - kw, 0) * cadence_us / 36e8) AS shortfall_kwh
    FROM {label_events(POINTS)} GROUP BY meter_id, event_id"""

EVENT_CONTEXT = f"""
    WITH scored AS MATERIALIZED {POINTS},
    extents AS (SELECT meter_id, event_id, min(seq) AS opens, max(seq) AS closes FROM {label_events("scored")} GROUP BY ALL)
    SELECT meter_id, event_id, reading_id, seq - opens AS offset_rows,
           CASE WHEN seq < opens THEN 'before' WHEN seq > closes THEN 'after' ELSE 'during' END AS phase,
           ts, kw AS value, median, robust_z
    FROM scored JOIN extents USING (meter_id) WHERE seq BETWEEN opens - 8 AND closes + 8"""
