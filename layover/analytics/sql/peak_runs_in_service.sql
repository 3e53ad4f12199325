WITH spans AS (
    SELECT service_date, unnest([min(route_id), NULL]) AS route_id, trip_id, min(time_s) AS start_s, max(time_s) AS end_s
    FROM stop_events e GROUP BY service_date, trip_id HAVING min(e.route_id) IS NOT NULL AND min(time_s) < max(time_s)
), at_starts AS (
    SELECT a.service_date, a.route_id, a.trip_id, a.start_s, count(*) AS under_way
    FROM spans a JOIN spans b ON a.service_date = b.service_date AND a.route_id IS NOT DISTINCT FROM b.route_id
        AND b.start_s <= a.start_s AND a.start_s < b.end_s
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS runs, max(under_way) AS peak,
    make_timestamp(first(start_s ORDER BY under_way DESC, start_s) * 1000000) AS peak_at
FROM at_starts GROUP BY ALL
