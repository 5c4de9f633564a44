WITH $raw_trips
SELECT region, origin_coord, destination_coord, datetime, feed,
    count(*) OVER same_meaning AS row_count,
    count(DISTINCT [origin_coord, destination_coord, datetime]) OVER same_meaning AS spellings
FROM parsed
WINDOW same_meaning AS (
    PARTITION BY ts, origin_x + 0, origin_y + 0, destination_x + 0, destination_y + 0,
        if(ts IS NULL, datetime, NULL),
        if(origin_x IS NULL, origin_coord, NULL),
        if(destination_x IS NULL, destination_coord, NULL)
)
QUALIFY row_number() OVER (
    same_meaning ORDER BY region NULLS LAST, feed NULLS LAST,
        origin_coord, destination_coord, datetime
) = 1
