WITH freezing AS (
    SELECT station, "date", "date" - (row_number() OVER (PARTITION BY station ORDER BY "date"))::INT AS spell
    FROM archive_values WHERE measure = 'TMAX' AND "value" <= 32
)
SELECT station, min("date") AS first_date, max("date") AS last_date, count(DISTINCT "date") AS days,
    min("value") FILTER (measure = 'TMIN') AS lowest_tmin, sum("value") FILTER (measure = 'SNOW') AS total_snow
FROM freezing JOIN archive_values USING (station, "date")
GROUP BY station, spell HAVING days >= 3
