WITH moves AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id, coalesce(departure_s, arrival_s) AS start_s,
        lead(time_s) OVER run - start_s AS seconds
    FROM stop_events WINDOW run AS (PARTITION BY service_date, trip_id ORDER BY stop_sequence)
)
SELECT from_stop_id, to_stop_id, hour(timezone('America/Chicago', to_timestamp(start_s))) AS local_hour, count(*) AS passages,
    list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM moves WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND seconds >= 0 GROUP BY 1, 2, 3
