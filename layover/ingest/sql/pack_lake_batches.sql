WITH stored AS (
    SELECT 'trip_updates' AS table_name, ingested FROM updates
    UNION ALL SELECT 'vehicle_positions', ingested FROM reports
    UNION ALL SELECT 'alerts', ingested FROM alert_rows
), withdrawn AS (
    SELECT min(ingested::DATE) AS batch_date FROM stored HAVING count(DISTINCT ingested::DATE) > 1
)
SELECT table_name, ingested::DATE AS batch_date, count(*) AS row_count, count(DISTINCT ingested) AS polls
FROM stored
WHERE ingested::DATE NOT IN (SELECT batch_date FROM withdrawn)
GROUP BY ALL
