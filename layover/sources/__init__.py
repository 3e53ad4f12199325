"""Readers for raw landing zone data: CSV files, GTFS-Realtime messages and weather API responses."""
