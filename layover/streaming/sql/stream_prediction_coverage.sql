SELECT s.vehicle_id, s.trip_id, s.ingested AS ingestion_time, count(DISTINCT p.ingested) AS prediction_polls,
    max(p.ingested) AS last_predicted_at
FROM reports s
LEFT JOIN predictions p
    ON s.trip_id = p.trip_id AND p.ingested BETWEEN s.ingested - INTERVAL 90 SECOND AND s.ingested + INTERVAL 90 SECOND
WHERE s.vehicle_id <> '' AND s.trip_id <> ''
GROUP BY ALL
