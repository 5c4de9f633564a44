WITH $raw_trips,
rebuilt AS ($apply_file_replacements)
SELECT coalesce(o.origin_coord, n.origin_coord) AS origin_coord,
    coalesce(o.destination_coord, n.destination_coord) AS destination_coord,
    coalesce(o.datetime, n.datetime) AS datetime,
    CASE WHEN o.source_file IS NULL THEN 'added' WHEN n.file_count IS NULL THEN 'removed'
        WHEN o.region IS DISTINCT FROM n.region OR o.feed IS DISTINCT FROM n.feed THEN 'changed'
        END AS change,
    o.region AS old_region, o.feed AS old_feed, n.region AS new_region, n.feed AS new_feed
FROM trips o FULL JOIN rebuilt n ON o.origin_coord IS NOT DISTINCT FROM n.origin_coord
    AND o.destination_coord IS NOT DISTINCT FROM n.destination_coord
    AND o.datetime IS NOT DISTINCT FROM n.datetime
WHERE change IS NOT NULL
