SELECT date_trunc('hour', ingested) AS hour_start, count(*) AS reports,
    count(*) FILTER (age < 0) AS ahead, count(*) FILTER (age > 120) AS stale,
    list_sort(list(age))[(count(*) + 1) // 2] AS median_age,
    list_sort(list(age))[(count(*) * 95 + 99) // 100] AS p95_age, max(age) AS max_age
FROM (SELECT ingested, ingested_s - time_s AS age FROM reports WHERE time_s BETWEEN 1 AND 4000000000)
GROUP BY 1
