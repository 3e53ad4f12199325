WITH routed AS (
    SELECT * REPLACE (min(route_id) OVER (PARTITION BY service_date, trip_id) AS route_id) FROM stop_events
), calls AS (
    SELECT service_date, trip_id, stop_sequence, route_id, stop_id,
        time_s - day_start_s AS arrives, coalesce(departure_s, arrival_s) - day_start_s AS leaves
    FROM routed JOIN kept_stops USING (stop_id)
    WHERE route_id IS NOT NULL AND lat IS NOT NULL AND service_date >= snapshot_date AND service_date < until
    QUALIFY count(*) OVER (PARTITION BY service_date, trip_id) >= 2
), raised AS (
    SELECT *, greatest(0, arrives, max(greatest(arrives, leaves)) OVER earlier) AS a, greatest(a, leaves) AS d
    FROM calls
    WINDOW earlier AS (PARTITION BY service_date, trip_id ORDER BY stop_sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT service_date, trip_id, stop_sequence, route_id, stop_id,
    printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) AS arrival_time,
    printf('%02d:%02d:%02d', d // 3600, d // 60 % 60, d % 60) AS departure_time,
    a <> arrives OR d <> leaves AS adjusted
FROM raised
