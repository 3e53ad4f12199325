WITH keyed AS (
    SELECT snapshot_date, table_name, id, count(*) AS copies
    FROM (
        SELECT 'stops' AS table_name, partition_date, nullif(stop_id, '') AS id FROM stops
        UNION ALL SELECT 'routes', partition_date, nullif(route_id, '') FROM routes
        UNION ALL SELECT 'trips', partition_date, nullif(trip_id, '') FROM trips
        UNION ALL SELECT 'calendar', partition_date, nullif(service_id, '') FROM calendar
        UNION ALL SELECT 'stop_times', partition_date,
            nullif(trip_id, '') || '#' || try_cast(regexp_extract(stop_sequence, '^ *\d{1,18} *$') AS BIGINT) FROM stop_times
    ) JOIN snapshots USING (table_name, partition_date)
    GROUP BY ALL
), found AS (
    SELECT snapshot_date, table_name || '_no_key' AS rule, copies AS violations FROM keyed WHERE id IS NULL
    UNION ALL SELECT snapshot_date, table_name || '_repeated_key', 1 FROM keyed WHERE id IS NOT NULL AND copies > 1
    UNION ALL SELECT snapshot_date, 'stop_without_place', 1 FROM kept_stops WHERE lat IS NULL
    UNION ALL SELECT snapshot_date, 'trip_unknown_route', 1 FROM kept_trips ANTI JOIN kept_routes USING (snapshot_date, route_id)
    UNION ALL SELECT snapshot_date, 'trip_unknown_service', 1 FROM kept_trips
        ANTI JOIN kept_calendar USING (snapshot_date, service_id) ANTI JOIN exceptions USING (snapshot_date, service_id)
    UNION ALL SELECT snapshot_date, 'call_unknown_trip', 1 FROM kept_calls ANTI JOIN kept_trips USING (snapshot_date, trip_id)
    UNION ALL SELECT snapshot_date, 'call_unknown_stop', 1 FROM kept_calls ANTI JOIN kept_stops USING (snapshot_date, stop_id)
    UNION ALL SELECT snapshot_date, 'trip_too_short', 1 FROM kept_trips
        ANTI JOIN (SELECT snapshot_date, trip_id FROM kept_calls GROUP BY ALL HAVING count(*) > 1) USING (snapshot_date, trip_id)
    UNION ALL SELECT snapshot_date, 'call_bad_clock', 1 FROM kept_calls
        WHERE (arrival_time IS NOT NULL AND arrival_clock IS NULL) OR (departure_time IS NOT NULL AND departure_clock IS NULL)
    UNION ALL SELECT snapshot_date, 'call_backwards', 1 FROM kept_calls WHERE leaves IS NOT NULL
        QUALIFY leaves < arrives OR arrives < lag(leaves) OVER (PARTITION BY snapshot_date, trip_id ORDER BY stop_sequence)
)
SELECT snapshot_date, rule, sum(violations)::BIGINT AS violations FROM found GROUP BY ALL
