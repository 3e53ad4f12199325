"""Transit and weather data on Spark: ingest raw feeds, clean them and model the service they describe."""

__version__ = "0.1.0"
