SELECT vehicle_id, fix_time, lat AS latitude, lon AS longitude, metres / seconds AS speed_in,
    lead(metres / seconds) OVER (PARTITION BY vehicle_id ORDER BY time_s) AS speed_out
FROM steps
QUALIFY speed_in > 40 AND speed_out > 40
