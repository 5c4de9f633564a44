WITH $raw_trips,
ends AS (
    SELECT unnest([origin_cell_x, destination_cell_x]) AS cell_x,
        unnest([origin_cell_y, destination_cell_y]) AS cell_y,
        hour(ts)::INT AS hour_of_day, unnest([-1, 1]) AS flow
    FROM trips WHERE is_sound AND has_origin AND has_destination
)
SELECT cell_x, cell_y, hour_of_day, count(*) FILTER (flow < 0) AS departures,
    count(*) FILTER (flow > 0) AS arrivals, sum(flow)::BIGINT AS net_flow
FROM ends
GROUP BY ALL
