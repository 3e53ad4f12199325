SELECT station, datatype, "value", "date", fetched AS ingestion_time
FROM good_records
WHERE run_date - request_date BETWEEN 1 AND 5
