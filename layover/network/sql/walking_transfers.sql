WITH latest AS (SELECT * FROM kept_stops WHERE NOT isfinite(until) AND lat IS NOT NULL)
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ^ 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS distance_m
FROM latest a JOIN latest b ON a.stop_id < b.stop_id
WHERE distance_m <= 400
