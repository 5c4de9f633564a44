WITH $raw_trips
SELECT region, count(*) AS trips, min(week_start) AS first_week, max(week_start) AS last_week,
    count(DISTINCT week_start) AS active_weeks,
    count(*) / ((last_week - first_week) / 7 + 1) AS avg_per_week
FROM trips
WHERE region IS NOT NULL AND is_sound
GROUP BY region
