SELECT ingested::DATE AS ingestion_date,
    CASE WHEN service_date IS NULL THEN 'no_date'
        WHEN coalesce(u.trip_id, '') = '' THEN 'no_trip'
        WHEN t.trip_id IS NULL THEN 'unknown_trip'
        WHEN u.route_id <> '' AND u.route_id IS DISTINCT FROM t.route_id THEN 'other_route'
        WHEN c.trip_id IS NULL THEN 'unknown_call'
        WHEN u.stop_id <> '' AND u.stop_id IS DISTINCT FROM c.stop_id THEN 'other_stop'
        ELSE 'matched' END AS outcome,
    count(*) AS row_count, count(DISTINCT nullif(u.trip_id, '')) AS trips
FROM updates u
LEFT JOIN kept_trips t ON u.trip_id = t.trip_id AND service_date >= t.snapshot_date AND service_date < t.until
LEFT JOIN kept_calls c
    ON u.trip_id = c.trip_id AND u.stop_sequence = c.stop_sequence AND service_date >= c.snapshot_date AND service_date < c.until
GROUP BY ALL
