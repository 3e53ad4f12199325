WITH labelled AS (
    SELECT coalesce(agency_id, '') AS agency_id, coalesce(d.route_id, '') AS route_id, service_date, delay
    FROM delays d LEFT JOIN kept_routes r ON d.route_id = r.route_id AND service_date >= snapshot_date AND service_date < until
)
SELECT CASE WHEN service_date IS NOT NULL THEN 'day' WHEN route_id IS NOT NULL THEN 'route'
        WHEN agency_id IS NOT NULL THEN 'agency' ELSE 'all' END AS level,
    agency_id, route_id, service_date, count(*) AS events, count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time, count(*) FILTER (delay > 300) AS late,
    on_time / events AS on_time_share, avg(delay) AS mean_delay
FROM labelled GROUP BY ROLLUP (agency_id, route_id, service_date) HAVING count(*) > 0
