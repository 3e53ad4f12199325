WITH runs AS (
    SELECT service_date, trip_id, min(vehicle_id) AS vehicle_id,
        arg_min(time_s, stop_sequence) AS start_s, arg_min(delay, stop_sequence) AS start_delay,
        arg_max(time_s, stop_sequence) AS end_s, arg_max(delay, stop_sequence) AS end_delay
    FROM delays GROUP BY ALL
)
SELECT service_date, trip_id, vehicle_id, lag(trip_id) OVER duty AS previous_trip_id,
    lag(end_delay) OVER duty AS previous_end_delay, start_delay, start_s - lag(end_s) OVER duty AS layover_seconds
FROM runs WHERE vehicle_id IS NOT NULL
WINDOW duty AS (PARTITION BY vehicle_id, service_date ORDER BY start_s, trip_id)
QUALIFY previous_trip_id IS NOT NULL
