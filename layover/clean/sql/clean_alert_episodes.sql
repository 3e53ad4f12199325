WITH polled AS (
    SELECT *, coalesce(epoch_us(ingested) - epoch_us(lag(ingested) OVER in_time) > 600000000, true) AS begins
    FROM alert_rows WINDOW in_time AS (PARTITION BY cause, effect, header ORDER BY ingested)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY cause, effect, header ORDER BY ingested) AS episode FROM polled
), ended AS (
    SELECT *, max(ingested) OVER (PARTITION BY cause, effect, header, episode) AS last_seen FROM numbered
)
SELECT cause, effect, header, min(ingested) AS first_seen, last_seen, count(DISTINCT ingested) AS polls,
    count(DISTINCT ingested) FILTER ("start" IS NOT NULL) AS active_polls,
    max(description) FILTER (ingested = last_seen) AS description, max(severity) AS severity,
    count(DISTINCT nullif(route_id, '')) AS routes, count(DISTINCT nullif(stop_id, '')) AS stops
FROM ended GROUP BY ALL
