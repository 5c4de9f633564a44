WITH ranked AS (
    SELECT source_file,
        row_number() OVER (trip ORDER BY landed_at, source_file) = 1 AS is_first,
        count(DISTINCT source_file) OVER trip AS files
    FROM trips_raw
    WINDOW trip AS (PARTITION BY origin_coord, destination_coord, datetime)
)
SELECT source_file, count(*) AS row_count,
    count(*) FILTER (is_first) AS new_trips,
    count(*) FILTER (is_first AND files = 1) AS sole_trips
FROM ranked
GROUP BY source_file
