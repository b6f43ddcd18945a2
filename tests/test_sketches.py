"""Tests that quantile sketch estimates stay within their rank error bounds."""

import math

from meterwatch.queries import readings, stored_model
from meterwatch.queries.readings_sql import CLEAN_READINGS
from meterwatch.queries.stored_model_sql import RECONSTRUCTION_ERRORS
from tests.support import connect_duckdb


def get_sorted_values_by_key(tables_dir, key_expr, value_col, source):
    list_expr = f"coalesce(list({value_col} ORDER BY {value_col}) FILTER ({value_col} IS NOT NULL), [])"
    return dict(
        connect_duckdb(tables_dir)
        .sql(f"SELECT {key_expr}, {list_expr} FROM {source} GROUP BY 1")
        .fetchall()
    )


def assert_rank_within_tolerance(estimate, count, values, quantile, tolerance):
    assert count == len(values)
    low = max(math.floor((quantile - tolerance) * count), 1)
    high = min(math.ceil((quantile + tolerance) * count) + 1, count)
    assert values[low - 1] - 1e-9 <= estimate <= values[high - 1] + 1e-9


def test_cadence(spark, awkward_tables):
    gaps = get_sorted_values_by_key(
        awkward_tables, "meter_id", "gap_minutes", f"({CLEAN_READINGS})"
    )
    rows = readings.approx_meter_cadence(spark, awkward_tables).collect()
    assert sorted(row.meter_id for row in rows) == sorted(gaps)
    for row in rows:
        if gaps[row.meter_id]:
            assert_rank_within_tolerance(
                row.freq_minutes, row.gaps, gaps[row.meter_id], 0.5, 0.01
            )
        else:
            assert (row.gaps, row.freq_minutes) == (0, 15.0)


def test_monthly_load_quantiles(spark, medium_tables):
    loads = get_sorted_values_by_key(
        medium_tables,
        "(meter_id, date_trunc('month', ts)::DATE)",
        "kw",
        f"({CLEAN_READINGS})",
    )
    rows = readings.approx_demand_quantiles(spark, medium_tables).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 6 * len(loads)
    for row in rows:
        assert_rank_within_tolerance(
            row.kw,
            row.readings,
            loads[row.meter_id, row.month_start],
            row.pct / 100,
            0.01,
        )


def test_error_thresholds(spark, medium_tables):
    errors = get_sorted_values_by_key(
        medium_tables,
        "meter_id",
        "ae_error",
        f"({RECONSTRUCTION_ERRORS}) WHERE is_train",
    )
    rows = stored_model.approx_error_thresholds(spark, medium_tables).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * len(errors)
    for row in rows:
        assert_rank_within_tolerance(
            row.threshold,
            row.training_rows,
            errors[row.meter_id],
            row.ae_percentile / 100,
            0.002,
        )
