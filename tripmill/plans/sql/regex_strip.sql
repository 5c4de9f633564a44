SELECT origin_coord, translate(origin_coord, '()', '') AS without_parentheses FROM trips_raw
