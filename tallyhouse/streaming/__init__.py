"""Structured Streaming jobs that keep tables and dashboards up to date."""
