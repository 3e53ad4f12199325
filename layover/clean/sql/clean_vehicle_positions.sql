SELECT vehicle_id, fix_time, trip_id, route_id, lat AS latitude, lon AS longitude, bearing, speed,
    ingested AS ingestion_time, copies
FROM fixes
