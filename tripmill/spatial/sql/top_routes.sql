WITH $raw_trips
SELECT region,
    (row_number() OVER (
        PARTITION BY region
        ORDER BY count(*) DESC, origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y
    ))::INT AS route_rank,
    origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y,
    count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM trips
WHERE region IS NOT NULL AND has_origin AND has_destination
GROUP BY region, origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y
QUALIFY route_rank <= 10
