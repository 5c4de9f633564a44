WITH $raw_trips
SELECT origin_coord, origin_lat, origin_long FROM parsed
