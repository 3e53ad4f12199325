WITH chained AS (
    SELECT *, count(*) FILTER (metres > 30 OR seconds > 300) OVER (PARTITION BY vehicle_id ORDER BY time_s) AS chain FROM steps
)
SELECT vehicle_id, min(fix_time) AS halt_start, max(fix_time) AS halt_end, count(*) AS fixes,
    first(lat ORDER BY time_s) AS latitude, first(lon ORDER BY time_s) AS longitude, first(route_id ORDER BY time_s) AS route_id
FROM chained GROUP BY vehicle_id, chain HAVING max(time_s) - min(time_s) >= 180
