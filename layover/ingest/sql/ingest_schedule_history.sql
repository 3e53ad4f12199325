SELECT parts[4][:-5] AS table_name, nullif(replace(parts[3], 'GTFS', ''), '') AS partition_date, pairs AS cells
FROM csv_records
WHERE len(parts) = 4 AND parts[2] = 'gtfs' AND parts[3] LIKE 'GTFS%'
    AND parts[4] IN ('agency.txt', 'stops.txt', 'routes.txt', 'trips.txt', 'stop_times.txt', 'calendar.txt', 'calendar_dates.txt')
