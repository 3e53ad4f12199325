SELECT vehicle_id, local_time::DATE AS local_date, count(*) AS fixes, count(DISTINCT trip_id) AS trips,
    coalesce(sum(metres) FILTER (counts), 0) AS distance_m, coalesce(sum(seconds) FILTER (counts), 0)::BIGINT AS tracked_seconds
FROM (SELECT *, seconds <= 300 AND metres <= 40 * seconds AS counts FROM steps)
GROUP BY ALL
