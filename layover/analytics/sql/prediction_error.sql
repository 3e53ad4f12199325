WITH polled AS (
    SELECT service_date, trip_id, stop_sequence, ingested, max(arrival_s) AS predicted_s FROM predictions GROUP BY ALL
), scored AS (
    SELECT route_id, predicted_s - epoch_us(p.ingested) // 1000000 AS horizon, predicted_s - arrival_s AS miss
    FROM stop_events e JOIN polled p USING (service_date, trip_id, stop_sequence)
    WHERE route_id IS NOT NULL AND p.ingested < e.ingested AND miss IS NOT NULL AND horizon >= 0
)
SELECT route_id,
    CASE WHEN horizon >= 1200 THEN 1200 WHEN horizon >= 600 THEN 600 WHEN horizon >= 300 THEN 300
        WHEN horizon >= 120 THEN 120 ELSE 0 END AS horizon_from,
    count(*) AS predictions, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM scored GROUP BY ALL
