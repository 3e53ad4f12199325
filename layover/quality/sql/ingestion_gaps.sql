WITH batches AS (
    SELECT 'vehicle_positions' AS table_name, epoch_us(ingestion_time) AS micros, count(*) AS size FROM vehicle_positions GROUP BY ALL
    UNION ALL SELECT 'trip_updates', epoch_us(ingestion_time), count(*) FROM trip_updates GROUP BY ALL
    UNION ALL SELECT 'alerts', epoch_us(ingestion_time), count(*) FROM alerts GROUP BY ALL
)
SELECT table_name, make_timestamp(micros) AS gap_start, make_timestamp(lead(micros) OVER w) AS gap_end,
    (lead(micros) OVER w - micros) // 1000000 AS gap_seconds, size AS rows_before, lead(size) OVER w AS rows_after
FROM batches
WINDOW w AS (PARTITION BY table_name ORDER BY micros)
QUALIFY lead(micros) OVER w - micros > 180000000
