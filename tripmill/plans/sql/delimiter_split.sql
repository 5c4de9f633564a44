SELECT origin_coord, string_split(origin_coord, ' ') AS pieces FROM trips_raw
