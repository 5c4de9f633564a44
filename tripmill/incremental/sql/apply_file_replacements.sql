WITH latest AS (
    SELECT * FROM (SELECT *, false AS withdrawn FROM trips_raw UNION ALL BY NAME FROM trip_deliveries)
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file)
),
standing AS (SELECT * FROM latest QUALIFY NOT bool_or(withdrawn) OVER (PARTITION BY source_file))
SELECT min(s.region) AS region, origin_coord, destination_coord, datetime,
    first(s.feed ORDER BY s.region NULLS LAST, s.feed NULLS LAST) AS feed,
    count(DISTINCT source_file) AS file_count
FROM standing s
GROUP BY origin_coord, destination_coord, datetime
