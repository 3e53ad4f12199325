WITH RECURSIVE latest AS (
    SELECT * FROM kept_stops WHERE NOT isfinite(until)
), links AS (
    SELECT a.stop_id AS here, b.stop_id AS there
    FROM latest a JOIN latest b ON a.lat IS NOT NULL AND b.lat IS NOT NULL
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 400
), connected AS (
    SELECT stop_id, stop_id AS other FROM latest
    UNION SELECT stop_id, there FROM connected JOIN links ON other = here
)
SELECT stop_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
