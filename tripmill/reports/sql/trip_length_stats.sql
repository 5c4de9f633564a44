WITH $raw_trips
SELECT region, week_start, count(*) AS trips, sum(length_km) AS total_km,
    avg(length_km) AS mean_km, median(length_km) AS median_km, max(length_km) AS max_km
FROM trips
WHERE region IS NOT NULL AND is_sound AND has_origin AND has_destination
GROUP BY ALL
