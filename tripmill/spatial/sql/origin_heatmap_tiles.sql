WITH $raw_trips,
origins AS (
    SELECT unnest([4, 8, 12, 16]) AS zoom, origin_x AS x, radians(origin_y) AS p
    FROM trips WHERE has_origin AND abs(origin_y) <= 85.0511
)
SELECT zoom,
    least(greatest(floor(n * (x + 180) / 360), 0), n - 1)::INT AS tile_x,
    least(greatest(floor(n * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2), 0), n - 1)::INT AS tile_y,
    count(*) AS trips
FROM (SELECT *, 2 ^ zoom AS n FROM origins)
GROUP BY ALL
