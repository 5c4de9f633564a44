WITH $raw_trips,
loads AS (
    SELECT region, week_start, ts, count(*) OVER (
        PARTITION BY region ORDER BY epoch_us(ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS in_hour
    FROM trips WHERE region IS NOT NULL AND is_sound
)
SELECT region, week_start, first(ts ORDER BY in_hour DESC, ts) AS peak_start,
    max(in_hour) AS peak_trips, count(*) AS week_trips
FROM loads
GROUP BY ALL
