-- Grows the set of arrivals ride by ride. A best journey never passes a stop twice, which bounds the rides.
WITH RECURSIVE today AS (
    SELECT trip_id, stop_sequence, stop_id, arrives, leaves
    FROM kept_calls JOIN planned_runs USING (trip_id)
    WHERE NOT isfinite(until) AND service_date = snapshot_date AND stop_id IS NOT NULL AND leaves IS NOT NULL
), legs AS (
    SELECT a.stop_id AS here, a.leaves, b.stop_id AS there, b.arrives
    FROM today a JOIN today b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence AND b.arrives >= a.leaves
), reached AS (
    SELECT stop_id, 21600::BIGINT AS arrival_seconds, 0 AS rides
    FROM (SELECT stop_id FROM today GROUP BY ALL ORDER BY count(*) DESC, stop_id LIMIT 1)
    UNION ALL
    SELECT there, min(arrives), rides + 1
    FROM reached JOIN legs ON stop_id = here AND leaves >= arrival_seconds + if(rides = 0, 0, 120)
    WHERE rides < (SELECT count(DISTINCT stop_id) FROM today)
    GROUP BY there, rides
)
SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY arrival_seconds, rides) = 1
