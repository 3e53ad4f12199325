WITH cells AS (
    SELECT 'vehicle_positions' AS table_name, ingestion_time,
        unnest(['vehicle_id', 'trip_id', 'route_id', 'latitude', 'longitude', 'bearing', 'speed', 'timestamp']) AS column_name,
        unnest([vehicle_id, trip_id, route_id, latitude, longitude, bearing, speed, "timestamp"]) AS cell
    FROM vehicle_positions
    UNION ALL
    SELECT 'trip_updates', ingestion_time,
        unnest(['trip_id', 'route_id', 'start_time', 'start_date', 'schedule_relationship', 'stop_id', 'stop_sequence',
            'arrival_time', 'departure_time', 'vehicle_id']),
        unnest([trip_id, route_id, start_time, start_date, schedule_relationship::TEXT, stop_id, stop_sequence::TEXT,
            arrival_time::TEXT, departure_time::TEXT, vehicle_id])
    FROM trip_updates
    UNION ALL
    SELECT 'alerts', ingestion_time,
        unnest(['cause', 'effect', 'header', 'description', 'severity', 'start', 'end', 'agency_id', 'route_id', 'stop_id']),
        unnest([cause::TEXT, effect::TEXT, header, description, severity::TEXT, "start"::TEXT, "end"::TEXT, agency_id, route_id, stop_id])
    FROM alerts
)
SELECT table_name, make_timestamp(epoch_us(ingestion_time))::DATE AS ingestion_date, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM cells GROUP BY ALL
