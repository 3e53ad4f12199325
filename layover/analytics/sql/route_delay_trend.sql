WITH days AS (
    SELECT route_id, service_date, count(*) AS events, avg(delay) AS mean_delay FROM delays WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT *,
    (SELECT avg(delay) FROM delays e WHERE e.route_id = d.route_id AND d.service_date - e.service_date BETWEEN 0 AND 6) AS mean_delay_7d,
    mean_delay - (SELECT mean_delay FROM days e WHERE e.route_id = d.route_id AND e.service_date = d.service_date - 7) AS week_change
FROM days d
