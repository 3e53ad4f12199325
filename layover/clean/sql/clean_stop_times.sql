WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, trip_id ORDER BY stop_sequence) AS nth FROM kept_calls
), timed AS (
    SELECT * FROM numbered WHERE leaves IS NOT NULL
), filled AS (
    SELECT c.*, (earlier.leaves + floor((later.arrives - earlier.leaves) * (c.nth - earlier.nth) / (later.nth - earlier.nth)))::BIGINT AS guess
    FROM numbered c
    ASOF LEFT JOIN timed earlier ON c.snapshot_date = earlier.snapshot_date AND c.trip_id = earlier.trip_id AND c.nth > earlier.nth
    ASOF LEFT JOIN timed later ON c.snapshot_date = later.snapshot_date AND c.trip_id = later.trip_id AND c.nth < later.nth
)
SELECT snapshot_date, trip_id, stop_sequence, stop_id, coalesce(arrives, guess) AS arrival_seconds,
    coalesce(leaves, guess) AS departure_seconds, arrives IS NULL AND guess IS NOT NULL AS interpolated
FROM filled
