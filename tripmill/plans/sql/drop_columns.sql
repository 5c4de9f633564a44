SELECT region, origin_coord, destination_coord, datetime, feed FROM trips_raw
