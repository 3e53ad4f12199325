WITH seen AS (
    SELECT service_date, trip_id, bool_or(schedule_relationship = 3) AS cancelled
    FROM (
        SELECT * FROM updates WHERE trip_id <> '' AND service_date IS NOT NULL
        QUALIFY ingested = max(ingested) OVER (PARTITION BY service_date, trip_id)
    )
    GROUP BY ALL
), due AS (
    SELECT *, true AS is_due FROM planned_runs
    WHERE service_date BETWEEN (SELECT min(service_date) FROM seen) AND (SELECT max(service_date) FROM seen)
)
SELECT service_date, trip_id, is_due IS NOT NULL AS planned, route_id,
    CASE WHEN cancelled IS NULL THEN 'unseen' WHEN cancelled THEN 'cancelled' ELSE 'operated' END AS status,
    coalesce(events, 0) AS stop_events
FROM due FULL JOIN seen USING (service_date, trip_id)
LEFT JOIN (SELECT service_date, trip_id, count(*) AS events FROM stop_events GROUP BY ALL) USING (service_date, trip_id)
