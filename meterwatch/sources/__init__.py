"""Input readers and validation for tables, the live feed, export files, settings and stored models."""
