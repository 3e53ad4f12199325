SELECT cause, effect, header, service_date, trip_id, count(DISTINCT stop_sequence) AS stop_events,
    make_timestamp(min(time_s) * 1000000) AS first_time, make_timestamp(max(time_s) * 1000000) AS last_time
FROM alert_rows a JOIN stop_events e ON epoch_us(a.ingested) BETWEEN (time_s - 120) * 1000000 AND time_s * 1000000
WHERE "start" IS NOT NULL AND (a.route_id <> '' OR a.stop_id <> '')
    AND (coalesce(a.route_id, '') = '' OR a.route_id = e.route_id) AND (coalesce(a.stop_id, '') = '' OR a.stop_id = e.stop_id)
GROUP BY ALL
