WITH $raw_trips,
unlabelled AS (SELECT *, origin_x AS from_x, origin_y AS from_y FROM trips WHERE region IS NULL),
circles AS (
    SELECT region AS filled_region, centre_x AS to_x, centre_y AS to_y, radius_km
    FROM service_regions WHERE centre_x IS NOT NULL AND centre_y IS NOT NULL
)
SELECT origin_coord, destination_coord, datetime, filled_region,
    CASE WHEN filled_region IS NOT NULL THEN $km_between END AS distance_km
FROM unlabelled LEFT JOIN circles ON CASE WHEN has_origin THEN $km_between <= radius_km END
QUALIFY row_number() OVER (
    PARTITION BY origin_coord, destination_coord, datetime ORDER BY distance_km, filled_region
) = 1
