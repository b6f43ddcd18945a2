"""DuckDB reference queries that fully recompute the expected final state of the stored tables."""

from meterwatch.queries.common_sql import (
    EVENTS,
    POINTS,
    READINGS,
    events,
    readings,
    with_flags,
    with_scores,
)

REVISED_READINGS = """
    WITH latest AS (
        SELECT * FROM reading_revisions
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY issued_at DESC, revision_id DESC) = 1)
    SELECT * FROM (
        SELECT reading_id, meter_id, ts, kw, NULL AS revision_id FROM meter_readings ANTI JOIN latest USING (reading_id)
        UNION SELECT reading_id, meter_id, ts, kw, revision_id FROM latest WHERE NOT withdrawn)
    WHERE ts IS NOT NULL AND isfinite(kw)"""


def _detect_events(series: str) -> str:
    return events(with_flags(with_scores(series)))


RESTATED_EVENTS = f"""
    SELECT meter_id, start_time,
           CASE WHEN o.points IS NULL THEN 'added' WHEN n.points IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.end_time AS old_end_time, n.end_time AS new_end_time, o.points AS old_points, n.points AS new_points
    FROM {EVENTS} o FULL JOIN {_detect_events(readings(f"({REVISED_READINGS})"))} n USING (meter_id, start_time)
    WHERE o.end_time IS DISTINCT FROM n.end_time OR o.points IS DISTINCT FROM n.points"""

EVENTS_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"SELECT {load_no} AS load_no, * FROM {_detect_events(readings(where=load_filter))}"
    for load_no, load_filter in enumerate(
        ("received_at < '2025-11-03'", "received_at < '2025-11-10'", "true"), start=1
    )
)

FLEET_RUN_COUNTS = f"""
    SELECT meter_id, point_rows, anomalous_points, count(event_id) AS events,
           coalesce(sum(points), 0)::BIGINT AS event_points
    FROM (SELECT meter_id, count(*) AS point_rows, count(*) FILTER (is_anom) AS anomalous_points
          FROM {POINTS} GROUP BY meter_id)
    LEFT JOIN {EVENTS} USING (meter_id) GROUP BY meter_id, point_rows, anomalous_points"""

_RUN_KEYS = "run_stamp, meter_id"
_RUN_SCORES = f"""(
    SELECT *, unnest(['20251120_060000', '20251120_090000']) AS run_stamp, unnest([5e0, 3.5e0]) AS z_thresh
    FROM {with_scores(READINGS)})"""
RUN_HISTORY = f"""
    WITH scored AS MATERIALIZED {with_flags(_RUN_SCORES, _RUN_KEYS, "z_thresh")},
    found AS (SELECT {_RUN_KEYS}, count(*) AS bursts FROM {events("scored", _RUN_KEYS)} GROUP BY ALL)
    SELECT {_RUN_KEYS}, count(*) AS point_rows, count(robust_z) AS scored_rows,
           count(*) FILTER (is_anom) AS anomalous_points, coalesce(max(bursts), 0) AS events,
           max(ts) AS last_ts, max(abs(robust_z)) AS max_abs_z
    FROM scored LEFT JOIN found USING ({_RUN_KEYS}) GROUP BY {_RUN_KEYS}"""
