"""Data quality checks for missing, malformed, stale or inconsistent data in the landing and raw layers."""
