SELECT * FROM trips_raw
QUALIFY row_number() OVER (
    PARTITION BY origin_coord, destination_coord, datetime
    ORDER BY region NULLS LAST, feed NULLS LAST, source_file, landed_at
) = 1
