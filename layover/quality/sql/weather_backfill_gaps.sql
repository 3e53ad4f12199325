WITH expected AS (
    SELECT request_station, run_date, run_date - unnest([1, 2, 3, 4, 5]) AS request_date
    FROM (SELECT DISTINCT request_station FROM responses),
        (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM responses)
), answers AS (
    SELECT request_station, run_date, request_date, count(*) AS answered, count(*) FILTER (status_code = 200) AS succeeded
    FROM responses GROUP BY ALL
), loaded AS (
    SELECT request_station, run_date, request_date, count(*) AS good FROM good_records GROUP BY ALL
)
SELECT request_station, run_date, request_date, coalesce(answered, 0) AS responses, coalesce(good, 0) AS good_records,
    CASE WHEN answered IS NULL THEN 'missing' WHEN succeeded = 0 THEN 'failed' WHEN good IS NULL THEN 'empty' ELSE 'loaded' END AS outcome
FROM expected
LEFT JOIN answers USING (request_station, run_date, request_date)
LEFT JOIN loaded USING (request_station, run_date, request_date)
