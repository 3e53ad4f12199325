WITH spans AS (
    SELECT service_date, route_id, trip_id,
        first(day_start_s + leaves ORDER BY stop_sequence) AS start_s, last(day_start_s + arrives ORDER BY stop_sequence) AS end_s
    FROM planned_runs JOIN kept_calls USING (trip_id)
    WHERE route_id IS NOT NULL AND leaves IS NOT NULL AND service_date >= snapshot_date AND service_date < until
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS runs, sum(greatest(end_s - start_s, 0))::BIGINT AS service_seconds,
    make_timestamp(min(start_s) * 1000000) AS first_start, make_timestamp(max(end_s) * 1000000) AS last_end
FROM spans GROUP BY ALL
