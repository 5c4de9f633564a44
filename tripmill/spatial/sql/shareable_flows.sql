WITH RECURSIVE $raw_trips,
-- Each trip at every size of square up to the first at which it has enough company.
pooled(month, cells_across, route, company) AS (
    SELECT date_trunc('month', ts)::DATE AS month, 1,
        [origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y] AS route,
        count(*) OVER (PARTITION BY month, route)
    FROM trips
    WHERE is_sound AND has_origin AND has_destination
    UNION ALL
    SELECT month, cells_across * 4,
        [(floor(cell / (cells_across * 4)) * cells_across * 4)::INT FOR cell IN route] AS wider,
        count(*) OVER (PARTITION BY month, wider)
    FROM pooled
    WHERE company < 10 AND cells_across < 64
)
SELECT month, cells_across, route[1] AS origin_cell_x, route[2] AS origin_cell_y,
    route[3] AS destination_cell_x, route[4] AS destination_cell_y, count(*) AS trips
FROM pooled
WHERE company >= 10
GROUP BY ALL
UNION ALL BY NAME
SELECT month, count(*) AS trips FROM pooled WHERE company < 10 AND cells_across = 64 GROUP BY month
