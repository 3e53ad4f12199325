"""Idempotent Parquet table writers that are safe to interrupt and rerun."""
