reports AS (SELECT * FROM trips_raw),
$trip_terms
