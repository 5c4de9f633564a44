WITH $raw_trips,
readings AS (
    SELECT trips.*, radius_km, centre_x AS to_x, centre_y AS to_y,
        unnest([false, true]) AS is_swapped,
        unnest([origin_x, origin_y]) AS from_x, unnest([origin_y, origin_x]) AS from_y
    FROM trips JOIN service_regions USING (region)
    WHERE centre_x IS NOT NULL AND centre_y IS NOT NULL AND isfinite(origin_x + origin_y)
)
SELECT origin_coord, destination_coord, datetime, region,
    r.origin_y AS origin_x, r.origin_x AS origin_y,
    r.destination_y AS destination_x, r.destination_x AS destination_y
FROM readings r
WHERE abs(from_x) <= 180 AND abs(from_y) <= 90 AND (from_x <> 0 OR from_y <> 0)
    AND $km_between <= radius_km
GROUP BY ALL
HAVING bool_and(is_swapped)
