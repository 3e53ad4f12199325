-- Instants are UTC timestamps without a zone, or epoch seconds where a name ends in _s.

-- Schedules. A row is in force from its snapshot_date to just before until.
snapshots AS (
    SELECT *, coalesce(lead(snapshot_date) OVER (PARTITION BY table_name ORDER BY snapshot_date), 'infinity'::DATE) AS until
    FROM (
        SELECT *, try_strptime(partition_date, '%Y%m%d')::DATE AS snapshot_date
        FROM (
            SELECT 'stops' AS table_name, partition_date FROM stops
            UNION SELECT 'routes', partition_date FROM routes
            UNION SELECT 'trips', partition_date FROM trips
            UNION SELECT 'stop_times', partition_date FROM stop_times
            UNION SELECT 'calendar', partition_date FROM calendar
            UNION SELECT 'calendar_dates', partition_date FROM calendar_dates
        )
        WHERE regexp_full_match(partition_date, '\d{8}')
    )
    WHERE year(snapshot_date) > 0
),
kept_stops AS (
    SELECT * EXCLUDE (lat, lon), CASE WHEN is_place THEN lat END AS lat, CASE WHEN is_place THEN lon END AS lon
    FROM (
        SELECT snapshot_date, until, stop_id, stop_name, stop_lat, stop_lon,
            try_cast(regexp_extract(stop_lat, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS lat,
            try_cast(regexp_extract(stop_lon, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS lon,
            abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS is_place
        FROM stops JOIN snapshots USING (partition_date)
        WHERE table_name = 'stops' AND stop_id <> ''
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, stop_id ORDER BY stop_name, stop_lat, stop_lon) = 1
    )
),
kept_routes AS (
    SELECT snapshot_date, until, route_id, nullif(r.agency_id, '') AS agency_id
    FROM routes r JOIN snapshots USING (partition_date)
    WHERE table_name = 'routes' AND route_id <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, route_id ORDER BY r.agency_id) = 1
),
kept_trips AS (
    SELECT snapshot_date, until, trip_id, nullif(t.route_id, '') AS route_id, nullif(t.service_id, '') AS service_id,
        coalesce(t.direction_id, '') AS direction_id
    FROM trips t JOIN snapshots USING (partition_date)
    WHERE table_name = 'trips' AND trip_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, trip_id ORDER BY t.route_id, t.service_id, trip_headsign, t.direction_id) = 1
),
kept_calls AS (
    SELECT snapshot_date, until, trip_id, seq AS stop_sequence, nullif(stop_id, '') AS stop_id, arrival_time, departure_time,
        a[1] * 3600 + a[2] * 60 + a[3] AS arrival_clock, d[1] * 3600 + d[2] * 60 + d[3] AS departure_clock,
        coalesce(arrival_clock, departure_clock) AS arrives, coalesce(departure_clock, arrival_clock) AS leaves
    FROM (
        SELECT *, try_cast(regexp_extract(stop_sequence, '^ *\d{1,18} *$') AS BIGINT) AS seq,
            try_cast(string_split(regexp_extract(arrival_time, '^ *\d\d?:[0-5]\d:[0-5]\d *$'), ':') AS BIGINT[]) AS a,
            try_cast(string_split(regexp_extract(departure_time, '^ *\d\d?:[0-5]\d:[0-5]\d *$'), ':') AS BIGINT[]) AS d
        FROM stop_times JOIN snapshots USING (partition_date)
        WHERE table_name = 'stop_times' AND trip_id <> '' AND seq IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, trip_id, seq ORDER BY arrival_time, departure_time, stop_id) = 1
    )
),
kept_calendar AS (
    SELECT snapshot_date, until, service_id, [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS weekdays,
        try_strptime(regexp_extract(start_date, '^\d{8}$'), '%Y%m%d')::DATE AS first_day,
        try_strptime(regexp_extract(end_date, '^\d{8}$'), '%Y%m%d')::DATE AS last_day
    FROM calendar JOIN snapshots USING (partition_date)
    WHERE table_name = 'calendar' AND service_id <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, service_id
        ORDER BY monday, tuesday, wednesday, thursday, friday, saturday, sunday, start_date, end_date) = 1
),
exceptions AS (
    SELECT snapshot_date, until, service_id, exception_type,
        try_strptime(regexp_extract("date", '^\d{8}$'), '%Y%m%d')::DATE AS service_date
    FROM calendar_dates JOIN snapshots USING (partition_date)
    WHERE table_name = 'calendar_dates' AND service_id <> ''
),
weekly_days AS (
    SELECT service_id, service_date
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS service_date FROM kept_calendar)
    WHERE weekdays[isodow(service_date)] = '1' AND service_date >= snapshot_date AND service_date < until
),
operating_days AS (
    SELECT *, epoch(timezone('America/Chicago', service_date + INTERVAL 12 HOUR))::BIGINT - 43200 AS day_start_s
    FROM (
        SELECT * FROM weekly_days
        UNION SELECT service_id, service_date FROM exceptions
            WHERE exception_type = '1' AND service_date >= snapshot_date AND service_date < until
        EXCEPT SELECT service_id, service_date FROM exceptions
            WHERE exception_type = '2' AND service_date >= snapshot_date AND service_date < until
    )
),
planned_runs AS (
    SELECT service_date, day_start_s, trip_id, route_id, direction_id
    FROM operating_days JOIN kept_trips USING (service_id)
    WHERE service_date >= snapshot_date AND service_date < until
),

-- Vehicle reports.
reports AS (
    SELECT *, make_timestamp(epoch_us(ingestion_time)) AS ingested, epoch_us(ingestion_time) // 1000000 AS ingested_s,
        try_cast(regexp_extract("timestamp", '^ *\d{1,18} *$') AS BIGINT) AS time_s,
        [try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            FOR cell IN [latitude, longitude, bearing, speed]] AS numbers
    FROM vehicle_positions
),
valid_reports AS (
    SELECT vehicle_id, make_timestamp(time_s * 1000000) AS fix_time, time_s,
        timezone('America/Chicago', to_timestamp(time_s)) AS local_time,
        nullif(r.trip_id, '') AS trip_id, nullif(r.route_id, '') AS route_id, numbers[1] AS lat, numbers[2] AS lon,
        CASE WHEN numbers[3] BETWEEN 0 AND 360 THEN numbers[3] END AS bearing,
        CASE WHEN numbers[4] >= 0 AND isfinite(numbers[4]) THEN numbers[4] END AS speed,
        ingested, ingested_s - time_s AS age,
        row_number() OVER (PARTITION BY vehicle_id, time_s
            ORDER BY ingested, r.trip_id, r.route_id, latitude, longitude, r.bearing, r.speed, "timestamp") AS precedence,
        count(*) OVER (PARTITION BY vehicle_id, time_s) AS copies
    FROM reports r
    WHERE vehicle_id <> '' AND time_s BETWEEN 1 AND 4000000000
        AND abs(numbers[1]) <= 90 AND abs(numbers[2]) <= 180 AND (numbers[1] <> 0 OR numbers[2] <> 0)
),
fixes AS (SELECT * FROM valid_reports WHERE precedence = 1),
timely_reports AS (SELECT * FROM valid_reports WHERE age BETWEEN -60 AND 900),
steps AS (
    SELECT *, time_s - lag(time_s) OVER track AS seconds,
        2 * 6371000 * asin(sqrt(sin(radians(lat - lag(lat) OVER track) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(lag(lat) OVER track)) * sin(radians(lon - lag(lon) OVER track) / 2) ^ 2)) AS metres
    FROM fixes WINDOW track AS (PARTITION BY vehicle_id ORDER BY time_s)
),

-- Trip updates and alerts.
updates AS (
    SELECT *, make_timestamp(epoch_us(ingestion_time)) AS ingested,
        try_strptime(regexp_extract(start_date, '^\d{8}$'), '%Y%m%d')::DATE AS service_date
    FROM trip_updates
),
predictions AS (
    SELECT service_date, trip_id, stop_sequence, ingested,
        nullif(route_id, '') AS route_id, nullif(stop_id, '') AS stop_id, nullif(vehicle_id, '') AS vehicle_id,
        CASE WHEN arrival_time BETWEEN 1 AND 4000000000 THEN arrival_time END AS arrival_s,
        CASE WHEN departure_time BETWEEN 1 AND 4000000000 THEN departure_time END AS departure_s,
        coalesce(arrival_s, departure_s) AS time_s,
        epoch(timezone('America/Chicago', service_date + INTERVAL 12 HOUR))::BIGINT - 43200 AS day_start_s
    FROM updates
    WHERE schedule_relationship <> 3 AND trip_id <> '' AND service_date IS NOT NULL AND stop_sequence IS NOT NULL
        AND time_s IS NOT NULL
),
stop_events AS (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY service_date, trip_id, stop_sequence
        ORDER BY ingested DESC, arrival_s DESC, departure_s DESC, stop_id DESC, route_id DESC, vehicle_id DESC) = 1
),
timed_events AS (
    SELECT e.*, day_start_s + arrival_clock AS planned_arrival_s, day_start_s + departure_clock AS planned_departure_s,
        coalesce(arrival_s - planned_arrival_s, departure_s - planned_departure_s) AS delay
    FROM stop_events e LEFT JOIN kept_calls c
        ON e.trip_id = c.trip_id AND e.stop_sequence = c.stop_sequence AND service_date >= snapshot_date AND service_date < until
),
delays AS (SELECT * FROM timed_events WHERE delay IS NOT NULL),
alert_rows AS (SELECT *, make_timestamp(epoch_us(ingestion_time)) AS ingested FROM alerts),

-- Landed files.
files AS (SELECT *, string_split(path, '/') AS parts FROM landed_files),
csv_lines AS (
    SELECT path, parts, modified_at, generate_subscripts(lines, 1) AS line_number,
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT path, parts, modified_at,
            [line FOR line IN regexp_split_to_array(ltrim(try(decode(content)), chr(65279)), '\r?\n') IF line <> ''] AS lines
        FROM files WHERE path LIKE '%.txt' OR path LIKE '%.csv'
    )
),
csv_records AS (
    SELECT r.path, r.parts, r.modified_at, h.cells AS names, [nullif(cell, '') FOR cell IN r.cells] AS cells,
        coalesce(array_to_string([pair[1] || '=' || pair[2] FOR pair IN list_sort(list_zip(h.cells, r.cells)) IF pair[2] <> ''], '|'), '') AS pairs
    FROM csv_lines r JOIN csv_lines h ON r.path = h.path AND h.line_number = 1 AND r.line_number > 1
),
archive_values AS (
    SELECT station, "date", measure, "value"
    FROM (
        SELECT modified_at, 'GHCND:' || cells[list_position(names, 'STATION')] AS station,
            try_cast(regexp_extract(cells[list_position(names, 'DATE')], '^\d{4}-\d\d-\d\d$') AS DATE) AS "date", measure,
            try_cast(regexp_extract(cells[list_position(names, measure)], '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS "value"
        FROM (
            SELECT *, unnest(['AWND', 'PRCP', 'SNOW', 'SNWD', 'TAVG', 'TMAX', 'TMIN']) AS measure
            FROM csv_records WHERE len(parts) = 3 AND parts[2] = 'weather' AND path LIKE '%.csv'
        )
    )
    WHERE station IS NOT NULL AND "date" IS NOT NULL AND isfinite("value")
    QUALIFY row_number() OVER (PARTITION BY station, "date", measure ORDER BY modified_at DESC, "value" DESC) = 1
),

-- Weather responses.
responses AS (
    SELECT *, make_timestamp(epoch_us(fetched_at)) AS fetched, fetched::DATE AS run_date,
        try_cast(try(decode(content)) AS JSON) AS body,
        coalesce(json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), 'NULL') IN ('NULL', 'ARRAY'), false) AS well_formed
    FROM weather_responses
),
weather_records AS (
    SELECT * EXCLUDE (record),
        CASE WHEN json_type(record, '$.station') = 'VARCHAR' THEN record ->> '$.station' END AS station,
        CASE WHEN json_type(record, '$.datatype') = 'VARCHAR' THEN record ->> '$.datatype' END AS datatype,
        try_cast(regexp_extract(record ->> '$.value', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS "value",
        try_cast(regexp_extract(record ->> '$.date', '^\d{4}-\d\d-\d\d') AS DATE) AS "date",
        CASE WHEN station IS NULL THEN 'station' WHEN datatype IS NULL THEN 'datatype'
            WHEN isfinite("value") IS NOT TRUE THEN 'value' WHEN "date" IS NULL THEN 'date' END AS reason
    FROM (
        SELECT payload_id, fetched, run_date, request_station, request_date,
            unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_index
        FROM (SELECT *, json_extract(body, '$.results[*]') AS records FROM responses WHERE status_code = 200 AND well_formed)
    )
),
good_records AS (SELECT * FROM weather_records WHERE reason IS NULL),
observations AS (
    SELECT station, "date", datatype, "value" FROM good_records
    QUALIFY row_number() OVER (PARTITION BY station, "date", datatype ORDER BY fetched DESC, "value" DESC) = 1
),
home_weather AS (
    SELECT "date" AS service_date, max("value") FILTER (datatype = 'TMAX') AS tmax,
        max("value") FILTER (datatype = 'PRCP') AS prcp, max("value") FILTER (datatype = 'SNOW') AS snow
    FROM observations WHERE station = 'GHCND:ZZ000000001' GROUP BY ALL
)
