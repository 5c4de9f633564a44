WITH $raw_trips
SELECT region, count(*) AS trips, (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank,
    max(ts) FILTER (is_sound) AS latest_time,
    first(feed ORDER BY ts DESC, feed NULLS LAST) FILTER (is_sound) AS latest_feed
FROM trips
WHERE region IS NOT NULL
GROUP BY region
