WITH $raw_trips
SELECT region, origin_coord, destination_coord, datetime, feed, ts AS "timestamp",
    isoyear(ts)::INT AS iso_year, week_year AS iso_week,
    origin_x, origin_y, destination_x, destination_y
FROM trips
