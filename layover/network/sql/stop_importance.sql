WITH RECURSIVE hops AS (
    SELECT stop_id, lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS target
    FROM kept_calls WHERE NOT isfinite(until) AND stop_id IS NOT NULL
), nodes AS (
    SELECT stop_id, count(*) OVER () AS n FROM (SELECT DISTINCT stop_id FROM hops)
), edges AS (
    SELECT stop_id, target, count(*) / sum(count(*)) OVER (PARTITION BY stop_id) AS share
    FROM hops WHERE stop_id <> target GROUP BY stop_id, target
), ranks AS (
    SELECT stop_id, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT nodes.stop_id, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n), done + 1
    FROM nodes
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM ranks JOIN edges USING (stop_id) GROUP BY ALL) ON nodes.stop_id = target
    JOIN (
        SELECT max(iteration) AS done, coalesce(sum(score) FILTER (stop_id NOT IN (SELECT stop_id FROM edges)), 0) AS stranded FROM ranks
    ) ON done < 20
)
SELECT stop_id, score FROM ranks WHERE iteration = 20
