SELECT vehicle_id, fix_time, trip_id, route_id, lat AS latitude, lon AS longitude, ingested AS ingestion_time
FROM timely_reports
QUALIFY row_number() OVER (PARTITION BY vehicle_id, fix_time ORDER BY precedence) = 1
