WITH marked AS (
    SELECT *, lag([stop_name, stop_lat, stop_lon, until::TEXT]) OVER (PARTITION BY stop_id ORDER BY snapshot_date)
        IS DISTINCT FROM [stop_name, stop_lat, stop_lon, snapshot_date::TEXT] AS begins
    FROM kept_stops
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY stop_id ORDER BY snapshot_date) AS version FROM marked
)
SELECT stop_id, version, stop_name, stop_lat, stop_lon, min(snapshot_date) AS valid_from,
    nullif(max(until), 'infinity'::DATE) AS valid_to
FROM numbered GROUP BY ALL
