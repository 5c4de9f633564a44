WITH $raw_trips,
used AS (
    SELECT *, [origin_coord, destination_coord, datetime] AS key,
        count(DISTINCT key) OVER (PARTITION BY region) AS in_region
    FROM parsed WHERE feed IS NOT NULL AND region IS NOT NULL
)
SELECT feed, region, count(DISTINCT key) AS trip_keys, trip_keys / max(in_region) AS coverage,
    min(ts) FILTER (is_sound) AS first_time, max(ts) FILTER (is_sound) AS last_time
FROM used
GROUP BY feed, region
