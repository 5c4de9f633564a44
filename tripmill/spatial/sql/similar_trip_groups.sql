WITH $raw_trips
SELECT origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y,
    hour(ts)::INT AS hour_of_day, count(*) AS trips, count(DISTINCT ts::DATE) AS active_days,
    min(ts) AS first_time, max(ts) AS last_time
FROM trips
WHERE is_sound AND has_origin AND has_destination
GROUP BY ALL
