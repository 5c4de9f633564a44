WITH reports AS (
    SELECT *, min(landed_at) OVER trip AS first_landed_at, max(landed_at) OVER trip AS last_landed_at
    FROM ($all_reports)
    WINDOW trip AS (PARTITION BY origin_coord, destination_coord, datetime)
),
$trip_terms
SELECT region, origin_coord, destination_coord, datetime, feed, ts AS "timestamp", week_year, year,
    first_landed_at, last_landed_at
FROM trips
