SELECT service_date, trip_id, ingested AS raised_at, stop_sequence, arrival_s - day_start_s - arrival_clock AS predicted_delay
FROM predictions JOIN kept_calls USING (trip_id, stop_sequence)
WHERE service_date >= snapshot_date AND service_date < until AND predicted_delay > 300
QUALIFY row_number() OVER (PARTITION BY service_date, trip_id ORDER BY ingested, stop_sequence, arrival_s DESC) = 1
