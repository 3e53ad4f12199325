-- 200 metres are less than 0.002 degrees of latitude everywhere.
WITH near AS (
    SELECT vehicle_id, fix_time, stop_id, 2 * 6371000 * asin(sqrt(sin(radians(f.lat - s.lat) / 2) ^ 2
        + cos(radians(f.lat)) * cos(radians(s.lat)) * sin(radians(f.lon - s.lon) / 2) ^ 2)) AS distance_m
    FROM (SELECT *, local_time::DATE AS local_date, floor(lat / 0.002) AS band FROM fixes) f
    JOIN (SELECT *, floor(lat / 0.002) + unnest([-1, 0, 1]) AS band FROM kept_stops) s USING (band)
    WHERE local_date >= snapshot_date AND local_date < until AND distance_m <= 200
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, fix_time ORDER BY distance_m, stop_id) = 1
)
SELECT vehicle_id, fix_time, stop_id, distance_m FROM fixes LEFT JOIN near USING (vehicle_id, fix_time)
