SELECT route_id, make_timestamp(start_s * 1000000) AS window_start, count(*) AS reports,
    count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed
FROM (SELECT *, time_s // 300 * 300 - unnest([0, 300, 600]) AS start_s FROM timely_reports WHERE route_id IS NOT NULL)
GROUP BY ALL
