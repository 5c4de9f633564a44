SELECT region, origin_coord, destination_coord, datetime, feed, source_file, landed_at,
    ts AS "timestamp", week_year, year, origin_lat, origin_long, destination_lat, destination_long
FROM parsed
