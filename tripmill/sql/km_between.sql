2 * 6371 * asin(least(1, sqrt(greatest(0,
    sin(radians(to_y - from_y) / 2) ^ 2
    + cos(radians(from_y)) * cos(radians(to_y)) * sin(radians(to_x - from_x) / 2) ^ 2
))))
