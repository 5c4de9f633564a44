WITH $raw_trips,
used AS (SELECT *, ts::DATE AS trip_date FROM trips WHERE region IS NOT NULL AND is_sound),
calendar AS (
    SELECT region,
        unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM used GROUP BY region
),
judged AS (
    SELECT region, trip_date, count(ts) AS trips, median(count(ts)) OVER (
        PARTITION BY region, isodow(trip_date) ORDER BY trip_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM calendar LEFT JOIN used USING (region, trip_date)
    GROUP BY region, trip_date
    QUALIFY trip_date - min(trip_date) OVER (PARTITION BY region) >= 56
)
SELECT *, if(trips > baseline, 'high', 'low') AS direction
FROM judged
WHERE (trips - baseline) ^ 2 > 16 * (baseline + 1)
