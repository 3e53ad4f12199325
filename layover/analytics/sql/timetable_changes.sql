WITH itineraries AS (
    SELECT snapshot_date, until, trip_id, count(*) AS calls, list(stop_id ORDER BY stop_sequence) AS stop_ids,
        list([arrival_clock, departure_clock] ORDER BY stop_sequence) AS clocks
    FROM kept_calls GROUP BY ALL
), compared AS (
    SELECT coalesce(n.snapshot_date, o.until) AS snapshot_date, coalesce(n.trip_id, o.trip_id) AS trip_id,
        CASE WHEN o.calls IS NULL THEN 'added' WHEN n.calls IS NULL THEN 'removed'
            WHEN o.stop_ids IS DISTINCT FROM n.stop_ids THEN 'rerouted'
            WHEN o.clocks IS DISTINCT FROM n.clocks THEN 'retimed' END AS change,
        coalesce(o.calls, 0) AS old_calls, coalesce(n.calls, 0) AS new_calls
    FROM itineraries o FULL JOIN itineraries n ON o.trip_id = n.trip_id AND o.until = n.snapshot_date
)
SELECT * FROM compared
WHERE change IS NOT NULL AND isfinite(snapshot_date)
    AND snapshot_date > (SELECT min(snapshot_date) FROM snapshots WHERE table_name = 'stop_times')
