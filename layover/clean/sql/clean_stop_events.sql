SELECT service_date, trip_id, stop_sequence, route_id, stop_id, vehicle_id,
    make_timestamp(arrival_s * 1000000) AS arrival, make_timestamp(departure_s * 1000000) AS departure,
    ingested AS ingestion_time, polls
FROM stop_events
JOIN (SELECT service_date, trip_id, stop_sequence, count(DISTINCT ingested) AS polls FROM predictions GROUP BY ALL)
    USING (service_date, trip_id, stop_sequence)
