WITH loaded AS (
    SELECT 'stops' AS table_name, partition_date FROM stops
    UNION ALL SELECT 'routes', partition_date FROM routes
    UNION ALL SELECT 'trips', partition_date FROM trips
    UNION ALL SELECT 'stop_times', partition_date FROM stop_times
    UNION ALL SELECT 'calendar', partition_date FROM calendar
    UNION ALL SELECT 'calendar_dates', partition_date FROM calendar_dates
), landed AS (
    SELECT parts[4][:-5] AS table_name, parts[3][5:] AS partition_date
    FROM csv_records
    WHERE len(parts) = 4 AND parts[2] = 'gtfs' AND regexp_full_match(parts[3], 'GTFS\d{8}')
        AND try_strptime(parts[3][5:], '%Y%m%d') IS NOT NULL
        AND parts[4] IN ('stops.txt', 'routes.txt', 'trips.txt', 'stop_times.txt', 'calendar.txt', 'calendar_dates.txt')
)
SELECT table_name, partition_date, count(*) AS row_count, false AS is_new
FROM loaded WHERE partition_date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, partition_date, count(*), true
FROM landed ANTI JOIN loaded USING (table_name, partition_date) GROUP BY ALL
