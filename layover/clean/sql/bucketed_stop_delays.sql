SELECT service_date, trip_id, stop_sequence, route_id, stop_id, vehicle_id,
    CASE WHEN arrival_s - planned_arrival_s IS NOT NULL THEN 'arrival' ELSE 'departure' END AS basis,
    make_timestamp(1000000 * if(basis = 'arrival', planned_arrival_s, planned_departure_s)) AS planned,
    make_timestamp(1000000 * if(basis = 'arrival', arrival_s, departure_s)) AS actual, delay AS delay_seconds
FROM delays
