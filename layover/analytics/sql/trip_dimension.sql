WITH journeys AS (
    SELECT snapshot_date, trip_id, count(*) AS size,
        first(stop_id ORDER BY stop_sequence) AS first_stop_id, last(stop_id ORDER BY stop_sequence) AS last_stop_id,
        first(leaves ORDER BY stop_sequence) FILTER (leaves IS NOT NULL) AS start_seconds,
        last(arrives ORDER BY stop_sequence) FILTER (leaves IS NOT NULL) AS end_seconds
    FROM kept_calls GROUP BY ALL
), hops AS (
    SELECT snapshot_date, trip_id, 2 * 6371000 * asin(sqrt(sin(radians(lat - lag(lat) OVER w) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lon - lag(lon) OVER w) / 2) ^ 2)) AS metres
    FROM kept_calls JOIN kept_stops USING (snapshot_date, stop_id)
    WHERE lat IS NOT NULL
    WINDOW w AS (PARTITION BY snapshot_date, trip_id ORDER BY stop_sequence)
)
SELECT snapshot_date, trip_id, route_id, service_id, agency_id, coalesce(size, 0) AS calls, first_stop_id, last_stop_id,
    start_seconds, end_seconds, coalesce(metres, 0) AS length_m
FROM kept_trips
LEFT JOIN kept_routes USING (snapshot_date, route_id)
LEFT JOIN journeys USING (snapshot_date, trip_id)
LEFT JOIN (SELECT snapshot_date, trip_id, sum(metres) AS metres FROM hops GROUP BY ALL) USING (snapshot_date, trip_id)
