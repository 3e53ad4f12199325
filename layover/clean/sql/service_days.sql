SELECT o.service_id, o.service_date, w.service_id IS NULL AS by_exception
FROM operating_days o LEFT JOIN weekly_days w ON o.service_id = w.service_id AND o.service_date = w.service_date
