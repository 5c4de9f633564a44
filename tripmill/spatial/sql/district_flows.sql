WITH $raw_trips,
edges AS (
    SELECT district_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b,
        list_min([corner.x FOR corner IN boundary]) AS west,
        list_max([corner.x FOR corner IN boundary]) AS east
    FROM districts
    WHERE len(boundary) >= 3
        AND list_bool_and([corner.x IS NOT NULL AND corner.y IS NOT NULL FOR corner IN boundary])
),
holders AS (
    SELECT text, min(district_id) AS district_id
    FROM (
        SELECT text, district_id
        FROM coordinates p JOIN edges ON p.y >= least(a.y, b.y) AND p.y < greatest(a.y, b.y)
        WHERE is_position AND p.x BETWEEN west AND east
            AND p.x < a.x + (p.y - a.y) * (b.x - a.x) / (b.y - a.y)
        GROUP BY ALL
        HAVING count(*) % 2 = 1
    )
    GROUP BY text
)
SELECT o.district_id AS origin_district_id, d.district_id AS destination_district_id,
    count(*) AS trips
FROM trips
LEFT JOIN holders o ON o.text = origin_coord
LEFT JOIN holders d ON d.text = destination_coord
WHERE has_origin AND has_destination
GROUP BY ALL
