WITH boardings AS (
    SELECT * FROM kept_calls QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY snapshot_date, trip_id)
), spaced AS (
    SELECT service_date, route_id, direction_id, stop_id, leaves,
        leaves - lag(leaves) OVER (PARTITION BY service_date, route_id, direction_id, stop_id ORDER BY leaves) AS gap
    FROM planned_runs JOIN boardings USING (trip_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND leaves IS NOT NULL
        AND service_date >= snapshot_date AND service_date < until
)
SELECT service_date, route_id, direction_id, stop_id, count(*) AS departures, min(leaves) AS first_seconds,
    max(leaves) AS last_seconds, max(gap) AS max_gap_seconds
FROM spaced GROUP BY ALL
