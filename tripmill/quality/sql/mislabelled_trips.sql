WITH $raw_trips,
circles AS (
    SELECT region AS starts_in, centre_x AS to_x, centre_y AS to_y, radius_km
    FROM service_regions
    WHERE centre_x + centre_y + radius_km IS NOT NULL
),
distances AS (
    SELECT *, $km_between AS distance_km
    FROM (SELECT *, origin_x AS from_x, origin_y AS from_y FROM trips WHERE has_origin), circles
),
strays AS (
    SELECT * FROM distances
    QUALIFY bool_or(starts_in = region AND distance_km > radius_km)
        OVER (PARTITION BY origin_coord, destination_coord, datetime)
)
SELECT region, origin_coord, destination_coord, datetime, feed, starts_in, distance_km
FROM strays
WHERE distance_km <= radius_km
QUALIFY row_number() OVER (
    PARTITION BY origin_coord, destination_coord, datetime ORDER BY distance_km, starts_in
) = 1
