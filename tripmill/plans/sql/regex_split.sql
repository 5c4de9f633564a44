SELECT origin_coord, string_split_regex(origin_coord, '[A-Za-z]') AS pieces FROM trips_raw
