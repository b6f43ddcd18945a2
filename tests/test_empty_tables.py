"""Tests that jobs succeed on empty tables and return empty results that still have a schema."""

import pytest

from meterwatch.queries import exports, reports, stored_model, zscore

QUERIES = (
    exports.hybrid_export_run,
    exports.load_exports_with_formats,
    exports.merge_overlapping_exports,
    zscore.zscore_events,
    zscore.peel_masked_anomalies,
    reports.cluster_events,
    stored_model.compare_stored_models,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert result_df.columns and result_df.collect() == []


def test_threshold_sweep_lists_every_rule_with_zero_counts(spark, empty_tables):
    assert [
        row[2:] for row in zscore.threshold_sweep(spark, empty_tables).collect()
    ] == [(0, 0, 0)] * 25
