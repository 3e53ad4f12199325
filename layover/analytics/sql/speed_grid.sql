SELECT floor(lat * 256)::INT AS cell_y, floor(lon * 256)::INT AS cell_x, hour(local_time) AS local_hour, count(*) AS fixes,
    count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed, avg((speed < 2)::INT) AS slow_share
FROM fixes WHERE speed IS NOT NULL GROUP BY ALL
