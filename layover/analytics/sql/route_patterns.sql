WITH patterns AS (
    SELECT route_id, direction_id, trip_id, string_agg(coalesce(stop_id, '?'), '>' ORDER BY stop_sequence) AS pattern
    FROM kept_trips t JOIN kept_calls c USING (trip_id)
    WHERE route_id IS NOT NULL AND NOT isfinite(t.until) AND NOT isfinite(c.until)
    GROUP BY ALL
)
SELECT route_id, direction_id, pattern, count(*) AS trips,
    row_number() OVER (PARTITION BY route_id, direction_id ORDER BY count(*) DESC, pattern) = 1 AS is_main
FROM patterns GROUP BY route_id, direction_id, pattern
