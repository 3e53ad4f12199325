WITH ranked AS (
    SELECT service_date, stop_id, sum(greatest(delay, 0))::BIGINT AS late_seconds, count(*) AS events,
        row_number() OVER (PARTITION BY service_date ORDER BY late_seconds DESC, stop_id) AS "position"
    FROM delays WHERE stop_id IS NOT NULL GROUP BY service_date, stop_id
)
SELECT service_date, "position", r.stop_id, stop_name, late_seconds, events
FROM ranked r LEFT JOIN kept_stops s ON r.stop_id = s.stop_id AND service_date >= snapshot_date AND service_date < until
WHERE "position" <= 10 AND late_seconds > 0
