SELECT origin_coord, destination_coord, datetime,
    min(r.region) AS region,
    first(r.feed ORDER BY r.region NULLS LAST, r.feed NULLS LAST) AS feed,
    count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT [r.region]) AS region_count, count(DISTINCT [r.feed]) AS feed_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM trips_raw r
GROUP BY 1, 2, 3
HAVING count(*) > 1
