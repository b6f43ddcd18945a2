"""Structured Streaming jobs for the live feed and uploads. Each job can restart without losing or duplicating rows."""
