"""DuckDB reference queries for scoring with stored autoencoders. Network layers are implemented as joins."""

from meterwatch.queries.common_sql import EVENT_FIELDS, READINGS, events
from meterwatch.queries.features_sql import (
    FEATURE_NAMES,
    SCREENED_FEATURES,
    TRAINING_SPLIT,
    with_features,
    with_vectors,
)
from meterwatch.queries.zscore_sql import CONFIGURED_POINTS

_LAYERS = 6
_NEWEST_MODEL = "(FROM stored_models ORDER BY model_id DESC LIMIT 1)"


def with_errors(features: str, models: str = _NEWEST_MODEL) -> str:
    """Build SQL that adds per-feature squared errors (``parts``) and their mean (``ae_error``) per row and model."""
    activations = f"(SELECT reading_id, model_id, features AS x FROM vectors, {models})"
    for layer in range(1, _LAYERS + 1):
        pre_activation = "bias + list_dot_product(x, inputs)"
        output = (
            pre_activation if layer == _LAYERS else f"greatest({pre_activation}, 0)"
        )
        activations = f"""(
            SELECT reading_id, model_id, list({output} ORDER BY unit) AS x
            FROM {activations} JOIN units USING (model_id) WHERE layer = {layer} GROUP BY reading_id, model_id)"""
    return f"""(
        WITH vectors AS MATERIALIZED {with_vectors(features)},
        layers AS (
            SELECT model_id, generate_subscripts(biases, 1) AS layer, unnest(weights) AS matrix, unnest(biases) AS b
            FROM {models}),
        units AS MATERIALIZED (
            SELECT model_id, layer, unit, b[unit] AS bias, [w[unit] FOR w IN matrix] AS inputs
            FROM (SELECT *, generate_subscripts(b, 1) AS unit FROM layers))
        SELECT * EXCLUDE (x), list_avg(parts) AS ae_error
        FROM (SELECT *, [(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(features, x)] AS parts
              FROM vectors JOIN {activations} USING (reading_id)))"""


def with_alarms(errors: str, percentile: str = "95") -> str:
    """Build SQL that adds ``ae_anom`` and each meter's ``threshold``, an interpolated percentile of training errors."""
    return f"""(
        WITH errors AS MATERIALIZED {errors},
        sorted AS (
            SELECT meter_id, list(ae_error ORDER BY ae_error) AS e, max({percentile}) * (count(*) - 1) / 100e0 + 1 AS p
            FROM errors WHERE is_train GROUP BY meter_id),
        levels AS (
            SELECT meter_id, e[floor(p)::INT] + (e[ceil(p)::INT] - e[floor(p)::INT]) * (p - floor(p)) AS threshold
            FROM sorted)
        SELECT *, ae_error >= threshold - 1e-9 AS ae_anom FROM errors JOIN levels USING (meter_id))"""


_ERRORS = with_errors(SCREENED_FEATURES)
_ALARMS = with_alarms(_ERRORS)

RECONSTRUCTION_ERRORS = (
    f"SELECT reading_id, meter_id, ts, kw AS value, is_train, ae_error FROM {_ERRORS}"
)

ERROR_THRESHOLDS = f"""
    SELECT meter_id, count(*) FILTER (is_train) AS training_rows, threshold,
           count(*) FILTER (ae_anom AND is_train) AS flagged_training,
           count(*) FILTER (ae_anom AND NOT is_train) AS flagged_excluded
    FROM {_ALARMS} GROUP BY meter_id, threshold"""

_CONFIGURED_FEATURES = with_features(
    f"(FROM {CONFIGURED_POINTS} WHERE ae_percentile BETWEEN 0 AND 100)", "NOT is_anom"
)
CONFIGURED_HYBRID_POINTS = f"""
    SELECT reading_id, meter_id, ts, kw AS value, robust_z, is_anom AS z_anom, ae_error, ae_anom,
           CASE WHEN lower(combine_mode) = 'and' THEN is_anom AND ae_anom ELSE is_anom OR ae_anom END AS is_anom
    FROM {with_alarms(with_errors(_CONFIGURED_FEATURES), "ae_percentile")}"""

_POINTS_BY_MODE = f"""(
    SELECT unnest(['or', 'and']) AS combine_mode, unnest([is_anom OR ae_anom, is_anom AND ae_anom]) AS is_anom,
           meter_id, seq, ts, kw, robust_z
    FROM {_ALARMS})"""
STORED_MODEL_HYBRID_EVENTS = (
    f"SELECT * FROM {events(_POINTS_BY_MODE, 'combine_mode, meter_id')}"
)

_AUTOENCODER_POINTS = f"""(
    SELECT meter_id, seq, ts, kw, NULL::DOUBLE AS robust_z, ae_anom AS is_anom
    FROM {with_alarms(with_errors(with_features(READINGS)))})"""
STORED_MODEL_AUTOENCODER_EVENTS = (
    f"SELECT meter_id, event_id, {EVENT_FIELDS} FROM {events(_AUTOENCODER_POINTS)}"
)

ERROR_ATTRIBUTION = f"""
    SELECT reading_id, meter_id, ts, ae_error, {FEATURE_NAMES}[list_position(parts, list_max(parts))] AS top_feature,
           list_max(parts) / nullif(list_sum(parts), 0) AS top_share
    FROM {_ALARMS} WHERE ae_anom"""

DETECTOR_AGREEMENT = f"""
    SELECT meter_id, count(*) FILTER (is_anom AND ae_anom) AS both_flag,
           count(*) FILTER (is_anom AND NOT ae_anom) AS z_only, count(*) FILTER (ae_anom AND NOT is_anom) AS ae_only,
           count(*) FILTER (NOT is_anom AND NOT ae_anom) AS neither,
           both_flag / nullif(both_flag + z_only + ae_only, 0) AS overlap
    FROM {_ALARMS} GROUP BY meter_id"""

STORED_MODEL_LOSSES = f"""
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY validation_loss, model_id DESC) = 1 AS is_best
    FROM (SELECT meter_id, model_id, count(*) AS validation_rows, avg(ae_error ORDER BY reading_id) AS validation_loss
          FROM {with_errors(SCREENED_FEATURES, "stored_models")}
          SEMI JOIN (FROM ({TRAINING_SPLIT}) WHERE role = 'validation') USING (reading_id)
          GROUP BY meter_id, model_id)"""

WEEKLY_MODEL_DRIFT = f"""
    SELECT meter_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS scored_rows, threshold,
           avg(ae_error) AS mean_error, avg(ae_anom::INT) AS flagged_share
    FROM {with_alarms(with_errors(with_features(READINGS, "ts < '2025-11-03'")))} WHERE NOT is_train GROUP BY ALL"""
