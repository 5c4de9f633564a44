WITH $raw_trips
SELECT region, feed, month, grouping(region) = 1 AS all_regions, grouping(feed) = 1 AS all_feeds,
    grouping(month) = 1 AS all_months, count(*) AS trips
FROM (SELECT *, if(is_sound, date_trunc('month', ts)::DATE, NULL) AS month FROM trips)
GROUP BY CUBE (region, feed, month)
HAVING count(*) > 0
