WITH $raw_trips
SELECT region, isoyear(ts)::INT AS iso_year, week_year AS iso_week, week_start,
    count(region) AS count_region
FROM trips
GROUP BY ALL
