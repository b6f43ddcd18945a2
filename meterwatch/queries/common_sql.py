"""Reference detector logic as DuckDB subqueries, written for readability rather than scale.

A series is a table with its ``key`` columns, ``seq``, ``ts`` and ``kw``.
"""

from __future__ import annotations

EVENT_FIELDS = "start_time, end_time, points, max_value, min_value, mean_value, max_abs_z, duration_minutes"


def readings(feed: str = "meter_readings", where: str = "true") -> str:
    """Select a feed's valid readings, deduplicate them and add a per-meter sequence number."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) AS seq
        FROM (SELECT DISTINCT reading_id, meter_id, ts, kw FROM {feed}
              WHERE ts IS NOT NULL AND isfinite(kw) AND {where}))"""


def with_runs(series: str, value: str, key: str = "meter_id") -> str:
    """Add a 1-based ``run_id`` and the length (``run_points``) of each run of consecutive rows with equal ``value``."""
    return f"""(
        SELECT * EXCLUDE (changes), count(*) OVER (PARTITION BY {key}, run_id) AS run_points
        FROM (SELECT *, (count(*) FILTER (changes) OVER (PARTITION BY {key} ORDER BY seq))::BIGINT AS run_id
              FROM (SELECT *, {value} IS DISTINCT FROM lag({value}) OVER (PARTITION BY {key} ORDER BY seq) AS changes
                    FROM {series})))"""


def with_flags(
    scored: str, key: str = "meter_id", z_thresh: str = "5", min_consecutive: str = "3"
) -> str:
    """Add ``is_point_anom`` and ``is_anom`` to rows with a ``robust_z``."""
    point_flags = f"(SELECT *, coalesce(abs(robust_z) >= {z_thresh}, false) AS is_point_anom FROM {scored})"
    return f"""(
        SELECT *, is_point_anom AND run_points >= {min_consecutive} AS is_anom
        FROM {with_runs(point_flags, "is_point_anom", key)})"""


def with_scores(
    series: str, key: str = "meter_id", window_rows: str = "672", min_values: str = "67"
) -> str:
    """Add ``median``, ``mad`` and ``robust_z``."""
    window = f"(PARTITION BY {key} ORDER BY seq ROWS BETWEEN {window_rows} - 1 PRECEDING AND CURRENT ROW)"

    def rolling_median(value: str) -> str:
        return f"CASE WHEN count({value}) OVER {window} >= {min_values} THEN median({value}) OVER {window} END"

    return f"""(
        SELECT *, 0.6745e0 * (kw - median) / (mad + 1e-9) AS robust_z
        FROM (SELECT *, {rolling_median("abs(kw - median)")} AS mad
              FROM (SELECT *, {rolling_median("kw")} AS median FROM {series})))"""


def with_cadence(series: str, key: str = "meter_id") -> str:
    """Add ``gap_us`` (time since the previous row) and ``cadence_us`` (median gap of the series)."""
    return f"""(
        SELECT *, coalesce(median(gap_us) OVER (PARTITION BY {key}), 9e8) AS cadence_us
        FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY {key} ORDER BY seq)) AS gap_us
              FROM {series}))"""


def label_events(
    points: str, key: str = "meter_id", limit_us: str = "1.5e0 * cadence_us"
) -> str:
    """Select the ``is_anom`` rows and assign each an ``event_id``."""
    window = f"(PARTITION BY {key} ORDER BY seq)"
    return f"""(
        SELECT *, count(*) FILTER (pause_us > {limit_us}) OVER {window} AS event_id
        FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER {window}) AS pause_us
              FROM {with_cadence(points, key)} WHERE is_anom))"""


def events(
    points: str,
    key: str = "meter_id",
    limit_us: str = "1.5e0 * cadence_us",
    cadence_us: str = "cadence_us",
) -> str:
    """Aggregate anomalous points into one row per event."""
    return f"""(
        SELECT {key}, event_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS points,
               max(kw) AS max_value, min(kw) AS min_value, avg(kw) AS mean_value, max(abs(robust_z)) AS max_abs_z,
               (epoch_us(max(ts)) - epoch_us(min(ts)) + max({cadence_us})) / 6e7 AS duration_minutes
        FROM {label_events(points, key, limit_us)} GROUP BY {key}, event_id)"""


READINGS = readings()
ON_TIME_READINGS = readings(where="received_at <= ts + INTERVAL 2 HOUR")
POINTS = with_flags(with_scores(READINGS))
EVENTS = events(POINTS)
