SELECT vehicle_id, fix_time, trip_id, route_id, lat AS latitude, lon AS longitude
FROM valid_reports WHERE age >= -60
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY fix_time DESC, precedence) = 1
