SELECT station, month("date") AS "month", measure, count(*) AS days, avg("value") AS mean_value,
    stddev_samp("value") AS stddev_value, min("value") AS min_value, max("value") AS max_value,
    first("date" ORDER BY "value" DESC, "date") AS max_date
FROM archive_values GROUP BY ALL
