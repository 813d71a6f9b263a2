"""Readers of the landed tables: hourly feeds, source responses, CSV export
lines and raw JSON records."""
