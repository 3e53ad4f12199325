WITH chosen AS (
    SELECT * FROM (
        SELECT station, "date", datatype AS measure, "value", 'daily' AS origin FROM observations
        UNION ALL SELECT station, "date", measure, "value", 'archive' FROM archive_values
    )
    WHERE measure IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD', 'AWND')
    QUALIFY row_number() OVER (PARTITION BY station, "date", measure ORDER BY origin = 'daily' DESC) = 1
)
SELECT station, "date",
    max("value") FILTER (measure = 'TMAX') AS tmax, max("value") FILTER (measure = 'TMIN') AS tmin,
    max("value") FILTER (measure = 'PRCP') AS prcp, max("value") FILTER (measure = 'SNOW') AS snow,
    max("value") FILTER (measure = 'SNWD') AS snwd, max("value") FILTER (measure = 'AWND') AS awnd,
    CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS source
FROM chosen GROUP BY station, "date"
