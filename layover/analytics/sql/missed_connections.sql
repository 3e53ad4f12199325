SELECT stop_id, a.route_id AS from_route_id, d.route_id AS to_route_id, count(*) AS connections,
    count(*) FILTER (d.departure_s < a.arrival_s) AS missed,
    avg(d.departure_s - a.arrival_s) FILTER (d.departure_s >= a.arrival_s) AS mean_wait
FROM timed_events a JOIN timed_events d USING (service_date, stop_id)
WHERE a.route_id <> d.route_id AND a.arrival_s IS NOT NULL AND d.departure_s IS NOT NULL
    AND d.planned_departure_s - a.planned_arrival_s BETWEEN 60 AND 600
GROUP BY ALL
