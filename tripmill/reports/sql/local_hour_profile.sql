WITH $raw_trips,
zones AS (SELECT * FROM service_regions WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
clocks AS (
    SELECT region, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts)) AS clock
    FROM trips LEFT JOIN zones USING (region)
    WHERE region IS NOT NULL AND is_sound
)
SELECT region, isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM clocks
GROUP BY 1, 2, 3
