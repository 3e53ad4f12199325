WITH RECURSIVE latest AS (
    SELECT * FROM kept_calls WHERE NOT isfinite(until) AND stop_id IS NOT NULL
), rides AS (
    SELECT DISTINCT a.stop_id AS here, b.stop_id AS there
    FROM latest a JOIN latest b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
), reached AS (
    SELECT DISTINCT stop_id, stop_id AS other, 0 AS taken FROM latest
    UNION SELECT stop_id, there, taken + 1 FROM reached JOIN rides ON other = here WHERE taken < 3
)
SELECT stop_id, count(DISTINCT other) FILTER (taken <= 1) - 1 AS within_1,
    count(DISTINCT other) FILTER (taken <= 2) - 1 AS within_2, count(DISTINCT other) - 1 AS within_3
FROM reached GROUP BY ALL
