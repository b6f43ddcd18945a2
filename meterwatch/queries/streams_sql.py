"""DuckDB batch reference queries for the final output of the streaming jobs."""

from meterwatch.queries.common_sql import (
    EVENT_FIELDS,
    ON_TIME_READINGS,
    READINGS,
    events,
    with_flags,
    with_scores,
)
from meterwatch.queries.features_sql import with_features
from meterwatch.queries.stored_model_sql import with_alarms, with_errors

ROUTED_READINGS = """
    SELECT DISTINCT reading_id, meter_id, ts, CASE WHEN isfinite(kw) THEN kw END AS kw,
           CASE WHEN ts IS NULL THEN 'no_time' WHEN kw IS NULL OR NOT isfinite(kw) THEN 'no_value'
                WHEN received_at > ts + INTERVAL 2 HOUR THEN 'late' ELSE 'on_time' END AS route
    FROM meter_readings"""

_ON_TIME_POINTS = with_flags(with_scores(ON_TIME_READINGS))

LIVE_ALERTS = f"""
    SELECT reading_id, meter_id, ts, min(ts) OVER run AS start_time, kw AS value, median, mad, robust_z
    FROM {_ON_TIME_POINTS} WHERE is_anom
    WINDOW run AS (PARTITION BY meter_id, run_id ORDER BY seq) QUALIFY row_number() OVER run = 3"""

LIVE_EVENTS = f"""
    SELECT meter_id, {EVENT_FIELDS} FROM {events(_ON_TIME_POINTS, limit_us="22.5 * 6e7", cadence_us="15 * 6e7")}"""

LIVE_MODEL_SCORES = f"""
    SELECT reading_id, meter_id, ts, kw AS value, ae_error, threshold, ae_anom AS is_anom
    FROM {with_alarms(with_errors(with_features(ON_TIME_READINGS, "ts < '2025-11-03'")))} WHERE NOT is_train"""

QUARTER_HOUR_PEAKS = f"""
    SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, count(*) AS readings,
           max(kw) AS peak_kw, avg(kw) AS mean_kw
    FROM {READINGS} GROUP BY ALL"""

METER_SILENCES = """
    SELECT meter_id, received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT meter_id, received_at FROM meter_readings)
    QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 2 HOUR"""
