SELECT f.vehicle_id, fix_time, f.trip_id, p.ingested AS predicted_at, stop_sequence, stop_id, p.time_s - f.time_s AS seconds_to_stop
FROM fixes f LEFT JOIN predictions p ON f.trip_id = p.trip_id AND p.ingested BETWEEN fix_time - INTERVAL 180 SECOND AND fix_time
QUALIFY row_number() OVER (
    PARTITION BY f.vehicle_id, fix_time ORDER BY p.ingested DESC, stop_sequence, p.time_s DESC, stop_id DESC) = 1
