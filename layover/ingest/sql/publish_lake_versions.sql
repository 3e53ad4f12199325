WITH stored AS (
    SELECT 'trip_updates' AS table_name, ingested FROM updates
    UNION ALL SELECT 'vehicle_positions', ingested FROM reports
    UNION ALL SELECT 'alerts', ingested FROM alert_rows
), published AS (
    SELECT row_number() OVER (ORDER BY batch_date) AS version, batch_date, batch_date AS last_held
    FROM (SELECT DISTINCT ingested::DATE AS batch_date FROM stored)
), versions AS (
    SELECT *, unnest(['trip_updates', 'vehicle_positions', 'alerts']) AS table_name
    FROM (
        SELECT * FROM published
        UNION ALL SELECT version + 1, batch_date, batch_date - 1 FROM published QUALIFY version = max(version) OVER ()
    )
)
SELECT version, v.table_name, batch_date, count(ingested) AS row_count, count(DISTINCT ingested) AS polls,
    max(ingested) AS last_ingested
FROM versions v LEFT JOIN stored s ON s.table_name = v.table_name AND ingested::DATE <= last_held
GROUP BY ALL
