WITH bad AS (
    SELECT route_id, time_s // 900 AS quarter FROM delays WHERE route_id IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 3 AND 2 * count(*) FILTER (delay > 300) > count(*)
), spells AS (
    SELECT route_id, 900 * min(quarter) AS start_s, 900 * max(quarter) + 900 AS end_s
    FROM (SELECT *, quarter - row_number() OVER (PARTITION BY route_id ORDER BY quarter) AS spell FROM bad)
    GROUP BY route_id, spell
), measured AS (
    SELECT route_id, make_timestamp(start_s * 1000000) AS spell_start, make_timestamp(end_s * 1000000) AS spell_end,
        count(*) AS events, count(DISTINCT (service_date, trip_id)) AS runs, max(delay) AS max_delay
    FROM spells JOIN delays USING (route_id) WHERE time_s >= start_s AND time_s < end_s GROUP BY ALL
)
SELECT *, CASE WHEN alerted_at IS NULL THEN 'unannounced' WHEN alerted_at < spell_start THEN 'ahead' ELSE 'during' END AS status
FROM (
    SELECT *, (
        SELECT min(ingested) FROM alert_rows a
        WHERE a.route_id = m.route_id AND "start" IS NOT NULL
            AND ingested >= spell_start - INTERVAL 1800 SECOND AND ingested < spell_end
    ) AS alerted_at
    FROM measured m
)
