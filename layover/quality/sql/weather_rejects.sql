SELECT payload_id, -1 AS record_index, request_station, request_date,
    CASE WHEN status_code = 200 THEN 'malformed' ELSE 'status' END AS reason
FROM responses WHERE status_code IS DISTINCT FROM 200 OR NOT well_formed
UNION ALL
SELECT payload_id, record_index, request_station, request_date, reason
FROM weather_records WHERE reason IS NOT NULL
