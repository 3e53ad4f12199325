WITH directed AS (
    SELECT service_date, e.route_id, coalesce(direction_id, '') AS direction_id, stop_id, time_s
    FROM stop_events e LEFT JOIN kept_trips t ON e.trip_id = t.trip_id AND service_date >= snapshot_date AND service_date < until
    WHERE e.route_id IS NOT NULL AND stop_id IS NOT NULL
), spaced AS (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY time_s) AS gap
    FROM directed QUALIFY gap IS NOT NULL
), averaged AS (
    SELECT *, avg(gap) OVER (PARTITION BY service_date, route_id, direction_id, stop_id) AS mean_gap FROM spaced
)
SELECT service_date, route_id, direction_id, stop_id, count(*) AS gaps, mean_gap, max(gap) AS max_gap,
    count(*) FILTER (gap < mean_gap / 2) AS bunched, sum(gap ^ 2) / nullif(2 * sum(gap), 0) AS expected_wait
FROM averaged GROUP BY ALL
