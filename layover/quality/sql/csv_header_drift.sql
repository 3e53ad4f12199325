WITH versions AS (
    SELECT f.parts[1] AS root, f.parts[4] AS file_name, f.parts[3][5:] AS partition_date, coalesce(cells, []) AS names
    FROM files f LEFT JOIN csv_lines h ON f.path = h.path AND line_number = 1
    WHERE len(f.parts) = 4 AND f.parts[2] = 'gtfs' AND regexp_full_match(f.parts[3], 'GTFS\d{8}')
        AND try_strptime(f.parts[3][5:], '%Y%m%d') IS NOT NULL AND f.path LIKE '%.txt'
), compared AS (
    SELECT *, lag(names) OVER (PARTITION BY root, file_name ORDER BY partition_date) AS old_names
    FROM versions QUALIFY old_names IS NOT NULL
), placed AS (
    SELECT *, list_position(old_names, column_name) AS old_position, list_position(names, column_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(names || old_names)) AS column_name FROM compared)
)
SELECT root, file_name, partition_date, column_name,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped' ELSE 'moved' END AS change,
    old_position, new_position
FROM placed
WHERE column_name <> '' AND old_position IS DISTINCT FROM new_position
