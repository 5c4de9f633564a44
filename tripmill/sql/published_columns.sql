region, origin_coord, destination_coord, datetime, feed, ts AS "timestamp", week_year, year,
origin_lat, origin_long, destination_lat, destination_long
