WITH groups AS (
    SELECT route_id,
        CASE WHEN snow > 0 THEN 'snow' WHEN prcp > 0 THEN 'rain' WHEN prcp IS NOT NULL THEN 'dry' ELSE 'unknown' END AS condition,
        count(DISTINCT service_date) AS days, count(*) AS events, avg(delay) AS mean_delay, avg((delay > 300)::INT) AS late_share
    FROM delays LEFT JOIN home_weather USING (service_date) WHERE route_id IS NOT NULL GROUP BY ALL
)
SELECT g.*, g.mean_delay - dry.mean_delay AS excess_delay
FROM groups g LEFT JOIN groups dry ON g.route_id = dry.route_id AND dry.condition = 'dry'
