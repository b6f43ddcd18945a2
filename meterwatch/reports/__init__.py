"""Reporting tables: data quality, chart data, fleet and site summaries, event details and sensitivity analysis."""
