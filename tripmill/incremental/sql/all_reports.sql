SELECT *, true AS is_old FROM trips_raw
UNION ALL BY NAME
SELECT * EXCLUDE (withdrawn), false AS is_old FROM trip_deliveries WHERE NOT withdrawn
