WITH $raw_trips,
used AS (SELECT * FROM trips WHERE region IS NOT NULL AND is_sound),
calendar AS (
    SELECT region,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM used GROUP BY region
),
series AS (
    SELECT region, week_start, count(ts) AS trips
    FROM calendar LEFT JOIN used USING (region, week_start) GROUP BY ALL
)
SELECT *, trips - lag(trips) OVER weeks AS change,
    (trips - lag(trips) OVER weeks) / nullif(lag(trips) OVER weeks, 0) AS growth,
    avg(trips) OVER (weeks ROWS 3 PRECEDING) AS mean_4_weeks,
    lag(trips, 52) OVER weeks AS trips_year_before
FROM series
WINDOW weeks AS (PARTITION BY region ORDER BY week_start)
