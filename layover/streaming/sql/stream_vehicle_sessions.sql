WITH marked AS (
    SELECT *, time_s - lag(time_s) OVER (PARTITION BY vehicle_id ORDER BY time_s) > 600 AS begins FROM timely_reports
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY vehicle_id ORDER BY time_s) AS duty FROM marked
)
SELECT vehicle_id, min(fix_time) AS session_start, max(fix_time) AS session_end,
    count(DISTINCT fix_time) AS fixes, count(DISTINCT trip_id) AS trips
FROM numbered GROUP BY vehicle_id, duty
