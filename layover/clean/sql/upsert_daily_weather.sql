SELECT *, "value" <> first_value AS revised
FROM (
    SELECT station, "date", datatype, first(r."value" ORDER BY fetched DESC, r."value" DESC) AS "value",
        first(r."value" ORDER BY fetched, r."value" DESC) AS first_value, min(fetched) AS first_fetched, max(fetched) AS last_fetched
    FROM good_records r GROUP BY ALL
)
