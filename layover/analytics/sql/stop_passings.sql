WITH pairs AS (
    SELECT local_time::DATE AS local_date, vehicle_id, trip_id, stop_sequence, stop_id, fix_time,
        2 * 6371000 * asin(sqrt(sin(radians(f.lat - s.lat) / 2) ^ 2
            + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(f.lon - s.lon) / 2) ^ 2)) AS metres
    FROM fixes f JOIN kept_calls c USING (trip_id) JOIN kept_stops s USING (stop_id)
    WHERE local_date >= c.snapshot_date AND local_date < c.until AND local_date >= s.snapshot_date AND local_date < s.until
)
SELECT local_date, vehicle_id, trip_id, stop_sequence, stop_id, first(fix_time ORDER BY metres, fix_time) AS passed_at,
    min(metres) AS distance_m, count(*) AS near_fixes
FROM pairs WHERE metres <= 100 GROUP BY ALL
