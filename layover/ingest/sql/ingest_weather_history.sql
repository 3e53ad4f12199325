SELECT nullif(split_part(parts[3], '-', 1), '') AS partition_year, pairs AS cells
FROM csv_records
WHERE len(parts) = 3 AND parts[2] = 'weather' AND path LIKE '%.csv'
