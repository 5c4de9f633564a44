WITH $raw_trips,
claims AS (
    SELECT *, count(*) OVER (PARTITION BY origin_coord, destination_coord, datetime) AS regions
    FROM (
        SELECT DISTINCT origin_coord, destination_coord, datetime, region, year, week_year
        FROM parsed
    )
)
SELECT region, year, week_year, count(*) FILTER (regions = 1) AS min_count, count(*) AS max_count
FROM claims
WHERE region IS NOT NULL
GROUP BY ALL
