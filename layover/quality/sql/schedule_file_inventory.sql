WITH expected AS (
    SELECT root, folder, nullif(replace(folder, 'GTFS', ''), '') AS partition_date,
        unnest(['agency', 'stops', 'routes', 'trips', 'stop_times', 'calendar', 'calendar_dates']) AS table_name
    FROM (
        SELECT DISTINCT parts[1] AS root, parts[3] AS folder
        FROM files WHERE len(parts) > 3 AND parts[2] = 'gtfs' AND parts[3] LIKE 'GTFS%'
    )
)
SELECT root, folder, table_name, partition_date,
    try_strptime(regexp_extract(partition_date, '^\d{8}$'), '%Y%m%d') IS NOT NULL AS valid_date,
    path IS NOT NULL AS present, octet_length(content) AS size_bytes
FROM expected LEFT JOIN files ON path = root || '/gtfs/' || folder || '/' || table_name || '.txt'
