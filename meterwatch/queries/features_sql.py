"""DuckDB reference SQL for the autoencoder feature queries."""

from meterwatch.queries.common_sql import POINTS, READINGS

_LAGS = (1, 2, 4, 8, 12, 24)
_CYCLES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos")
FEATURE_NAMES = [
    "kw",
    *(f"lag_{lag}" for lag in _LAGS),
    "roll_mean_96",
    "roll_std_96",
    *_CYCLES,
]


def with_features(series: str, is_train: str = "true") -> str:
    """Add the feature columns and ``is_train``, dropping each meter's 95 warm-up rows."""
    lag_columns = ", ".join(
        f"lag(kw, {lag}) OVER (PARTITION BY meter_id ORDER BY seq) AS lag_{lag}"
        for lag in _LAGS
    )
    hour_angle = "2 * pi() * (hour(ts) + minute(ts) / 60e0) / 24"
    dow_angle = "2 * pi() * (isodow(ts) - 1) / 7"
    return f"""(
        SELECT *, {lag_columns}, avg(kw) OVER recent AS roll_mean_96,
               CASE WHEN min(kw) OVER recent = max(kw) OVER recent THEN 0 ELSE stddev_samp(kw) OVER recent END
                   AS roll_std_96,
               sin({hour_angle}) AS hour_sin, cos({hour_angle}) AS hour_cos, sin({dow_angle}) AS dow_sin, cos({dow_angle}) AS dow_cos,
               {is_train} AS is_train
        FROM {series}
        WINDOW recent AS (PARTITION BY meter_id ORDER BY seq ROWS 95 PRECEDING)
        QUALIFY seq > 95)"""


def _scale_expr(stddev: str) -> str:
    return f"CASE WHEN {stddev} < 1e-9 THEN 1 ELSE {stddev} END"


def with_vectors(features: str) -> str:
    """Add ``features``, standardised on each meter's ``is_train`` rows. Meters with no training rows are dropped."""
    training_window = "FILTER (is_train) OVER (PARTITION BY meter_id)"
    scaled_values = (
        f"({x} - avg({x}) {training_window}) / {_scale_expr(f'stddev_pop({x}) {training_window}')}"
        for x in FEATURE_NAMES
    )
    return f"(SELECT *, [{', '.join(scaled_values)}] AS features FROM {features} QUALIFY count(*) {training_window} > 0)"


SCREENED_FEATURES = with_features(POINTS, is_train="NOT is_anom")

DEMAND_FEATURES = f"SELECT reading_id, meter_id, ts, {', '.join(FEATURE_NAMES)} FROM {with_features(READINGS)}"

TRAINING_SPLIT = f"""
    SELECT reading_id, meter_id, ts, robust_z,
           CASE WHEN is_anom THEN 'excluded'
                WHEN row_number() OVER (alike ORDER BY seq) <= 9 * count(*) OVER alike // 10 THEN 'fit'
                ELSE 'validation' END AS role
    FROM {POINTS} WHERE seq > 95 WINDOW alike AS (PARTITION BY meter_id, is_anom)"""

SCALER_STATS = f"""
    SELECT meter_id, feature, count(*) AS training_rows, avg(x) AS mean, {_scale_expr("stddev_pop(x)")} AS scale
    FROM (SELECT meter_id, unnest({FEATURE_NAMES}) AS feature, unnest([{", ".join(FEATURE_NAMES)}]) AS x
          FROM {SCREENED_FEATURES} WHERE is_train)
    GROUP BY meter_id, feature"""

SCALED_FEATURES = f"SELECT reading_id, meter_id, ts, is_train, features FROM {with_vectors(SCREENED_FEATURES)}"
