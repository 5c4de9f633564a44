WITH $raw_trips,
slots AS (
    SELECT origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y,
        isodow(ts)::INT AS weekday, hour(ts)::INT AS hour_of_day, week_start,
        week_start - 7 * (dense_rank() OVER (
            PARTITION BY origin_cell_x, origin_cell_y, destination_cell_x, destination_cell_y,
                isodow(ts), hour(ts)
            ORDER BY week_start
        ))::INT AS run
    FROM trips WHERE is_sound AND has_origin AND has_destination
)
SELECT * EXCLUDE (run) FROM (
    SELECT * EXCLUDE (week_start), min(week_start) AS first_week, max(week_start) AS last_week,
        count(DISTINCT week_start)::INT AS weeks, count(*) AS trips
    FROM slots GROUP BY ALL
)
WHERE weeks >= 4
