WITH covered AS (
    SELECT DISTINCT route_id, epoch_us(ingested) // 1000000 + unnest(range(90)) AS second_s
    FROM alert_rows WHERE route_id <> '' AND "start" IS NOT NULL
), pieces AS (
    SELECT route_id, make_timestamp(second_s * 1000000)::DATE AS utc_date, piece, count(*) AS seconds
    FROM (SELECT *, second_s - row_number() OVER (PARTITION BY route_id ORDER BY second_s) AS piece FROM covered)
    GROUP BY ALL
)
SELECT route_id, utc_date, sum(seconds)::BIGINT AS covered_seconds, count(*) AS stretches, max(seconds) AS longest_seconds
FROM pieces GROUP BY ALL
