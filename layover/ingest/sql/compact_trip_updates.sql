SELECT trip_id, route_id, start_time, start_date, schedule_relationship, stop_id, stop_sequence, arrival_time,
    departure_time, vehicle_id, ingested AS ingestion_time, ingested::DATE AS ingestion_date
FROM updates
