"""DuckDB reference queries for z-score detection."""

from meterwatch.queries.common_sql import (
    EVENTS,
    POINTS,
    READINGS,
    events,
    readings,
    with_flags,
    with_scores,
)

ZSCORE_POINTS = f"""
    SELECT reading_id, meter_id, ts, kw, kw AS value, median, mad, robust_z, is_point_anom, is_anom FROM {POINTS}"""

ZSCORE_EVENTS = f"SELECT * FROM {EVENTS}"

BRIDGED_EVENTS = (
    f"SELECT * FROM {events(POINTS, limit_us='60 * 6e7', cadence_us='15 * 6e7')}"
)

FLAG_RUNS = f"""
    SELECT meter_id, run_id, is_point_anom, min(ts) AS start_time, max(ts) AS end_time, count(*) AS points,
           bool_or(is_anom) AS confirmed
    FROM {POINTS} GROUP BY meter_id, run_id, is_point_anom"""

_NAN_AS_NULL = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
    for name in ("z_thresh", "max_gap_minutes", "freq_minutes", "ae_percentile")
)
_CONFIGURED_READINGS = f"""(
    SELECT r.*, coalesce(window_rows, 672) AS window_rows, coalesce(z_thresh, 5) AS z_thresh,
           coalesce(min_consecutive, 3) AS min_consecutive, max_gap_minutes * 6e7 AS given_limit_us,
           freq_minutes * 6e7 AS given_cadence_us, coalesce(ae_percentile, 95) AS ae_percentile, combine_mode
    FROM {READINGS} r LEFT JOIN (
        SELECT * REPLACE ({_NAN_AS_NULL}) FROM detector_settings
        QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY changed_at DESC, setting_id DESC) = 1
    ) USING (meter_id)
    WHERE coalesce(window_rows, 672) >= 20)"""

CONFIGURED_POINTS = with_flags(
    with_scores(
        _CONFIGURED_READINGS,
        window_rows="window_rows",
        min_values="greatest(20, window_rows // 10)",
    ),
    z_thresh="z_thresh",
    min_consecutive="min_consecutive",
)

_EFFECTIVE_CADENCE = "coalesce(given_cadence_us, cadence_us)"
_EFFECTIVE_GAP_LIMIT = f"coalesce(given_limit_us, 1.5e0 * {_EFFECTIVE_CADENCE})"
CONFIGURED_EVENTS = f"SELECT * FROM {events(CONFIGURED_POINTS, limit_us=_EFFECTIVE_GAP_LIMIT, cadence_us=_EFFECTIVE_CADENCE)}"

_EVENT_LOG = """(
    SELECT event_type AS series_id, ts, value AS kw,
           row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) AS seq
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value))"""
_EVENT_LOG_POINTS = with_flags(
    with_scores(_EVENT_LOG, "series_id", "96", "20"), "series_id", "3", "2"
)
IRREGULAR_SERIES_EVENTS = f"SELECT * FROM {events(_EVENT_LOG_POINTS, 'series_id')}"

_WITH_WEEK_ROWS = f"""(
    SELECT *, seq + 1 - min(seq) OVER (
        PARTITION BY meter_id ORDER BY epoch_us(ts) RANGE BETWEEN 7 * 86400000000 - 1 PRECEDING AND CURRENT ROW
    ) AS week_rows FROM {READINGS})"""
SEVEN_DAY_ZSCORE = f"""
    SELECT reading_id, meter_id, ts, kw AS value, median, mad, robust_z, is_anom
    FROM {with_flags(with_scores(_WITH_WEEK_ROWS, window_rows="week_rows"))}"""

_LATER_PASSES = ", ".join(
    f"pass_{pass_no + 1} AS MATERIALIZED {with_flags(with_scores(readings(f'pass_{pass_no}', 'NOT is_anom')))}"
    for pass_no in range(1, 5)
)
PEELED_ANOMALIES = f"WITH pass_1 AS MATERIALIZED {POINTS}, {_LATER_PASSES} " + " UNION ALL ".join(
    f"SELECT reading_id, meter_id, ts, kw AS value, {pass_no} AS found_round, robust_z FROM pass_{pass_no} WHERE is_anom"
    for pass_no in range(1, 6)
)

_RULE_KEYS = "meter_id, z_thresh, min_consecutive"
_RULE_POINTS = with_flags(
    f"(FROM {with_scores(READINGS)}, rules)", _RULE_KEYS, "z_thresh", "min_consecutive"
)
THRESHOLD_SWEEP = f"""
    WITH rules AS (
        SELECT z_thresh, unnest([1, 2, 3, 4, 6]) AS min_consecutive FROM (SELECT unnest([3, 4, 5, 6, 8]) AS z_thresh))
    SELECT z_thresh, min_consecutive, coalesce(sum(points), 0)::BIGINT AS anomalous_points,
           count(event_id) AS events, count(DISTINCT meter_id) AS meters_affected
    FROM rules LEFT JOIN {events(_RULE_POINTS, _RULE_KEYS)} USING (z_thresh, min_consecutive)
    GROUP BY z_thresh, min_consecutive"""

_WINDOW_KEYS = "meter_id, window_rows"
_WINDOW_SCORES = with_scores(
    f"(SELECT *, unnest([96, 672, 2688]) AS window_rows FROM {READINGS})",
    _WINDOW_KEYS,
    "window_rows",
    "greatest(20, window_rows // 10)",
)
WINDOW_SWEEP = f"""
    WITH swept AS MATERIALIZED {with_flags(_WINDOW_SCORES, _WINDOW_KEYS)},
    counts AS (
        SELECT {_WINDOW_KEYS}, count(robust_z) AS scored_rows, count(*) FILTER (is_anom) AS anomalous_points,
               count(*) FILTER (is_anom AND in_baseline) AS shared_points
        FROM swept JOIN (SELECT reading_id, is_anom AS in_baseline FROM swept WHERE window_rows = 672)
            USING (reading_id)
        GROUP BY ALL),
    found AS (SELECT {_WINDOW_KEYS}, count(*) AS events FROM {events("swept", _WINDOW_KEYS)} GROUP BY ALL)
    SELECT {_WINDOW_KEYS}, scored_rows, anomalous_points, coalesce(events, 0) AS events, shared_points
    FROM counts LEFT JOIN found USING ({_WINDOW_KEYS})"""

_LEVEL_KEYS = "meter_id, level_percent"
_FAULTY_READINGS = f"""(
    SELECT * REPLACE (CASE WHEN fault IS NULL THEN kw ELSE kw * (level_percent / 100e0) END AS kw)
    FROM (SELECT *, unnest([10, 50, 100, 150, 200]) AS level_percent,
                 CASE WHEN seq % 500 BETWEEN 301 AND 304 AND seq // 500 * 500 + 304 <= readings THEN seq // 500 END
                     AS fault
          FROM (SELECT *, count(*) OVER (PARTITION BY meter_id) AS readings FROM {READINGS})))"""
INJECTED_FAULT_RECALL = f"""
    SELECT {_LEVEL_KEYS}, count(DISTINCT fault) AS faults, count(DISTINCT fault) FILTER (is_anom) AS detected,
           detected / faults AS recall
    FROM {with_flags(with_scores(_FAULTY_READINGS, _LEVEL_KEYS), _LEVEL_KEYS)}
    WHERE fault IS NOT NULL GROUP BY {_LEVEL_KEYS}"""
