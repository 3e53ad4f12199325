"""Raw layer ingestion: load landed data into twelve append-only Parquet tables without changing or dropping values."""
