WITH observed AS (
    SELECT service_date, route_id, count(DISTINCT trip_id) AS observed_runs, avg(delay) AS mean_delay
    FROM timed_events WHERE route_id IS NOT NULL GROUP BY ALL
), due AS (
    SELECT service_date, route_id, count(*) AS runs FROM planned_runs GROUP BY ALL
), fleet AS (
    SELECT local_time::DATE AS service_date, route_id, count(DISTINCT vehicle_id) AS size FROM fixes GROUP BY ALL
), shown AS (
    SELECT timezone('America/Chicago', ingestion_time)::DATE AS service_date, route_id, count(DISTINCT (cause, effect, header)) AS showing
    FROM alerts WHERE "start" IS NOT NULL GROUP BY ALL
)
SELECT service_date, route_id, observed_runs, mean_delay, coalesce(runs, 0) AS planned_runs, coalesce(size, 0) AS vehicles,
    coalesce(showing, 0) AS active_alerts, tmax, prcp, snow
FROM observed
LEFT JOIN due USING (service_date, route_id)
LEFT JOIN fleet USING (service_date, route_id)
LEFT JOIN shown USING (service_date, route_id)
LEFT JOIN home_weather USING (service_date)
