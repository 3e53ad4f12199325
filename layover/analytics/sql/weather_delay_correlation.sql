SELECT route_id, datatype, count(*) AS days,
    CASE WHEN count(DISTINCT "value") > 1 THEN regr_slope(y, "value") END AS slope,
    CASE WHEN count(DISTINCT "value") > 1 AND count(DISTINCT y) > 1 THEN corr(y, "value") END AS correlation
FROM (SELECT route_id, service_date AS "date", avg(delay) AS y FROM delays WHERE route_id IS NOT NULL GROUP BY ALL)
JOIN observations USING ("date")
WHERE station = 'GHCND:ZZ000000001'
GROUP BY route_id, datatype HAVING count(*) >= 3
