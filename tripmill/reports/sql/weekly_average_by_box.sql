WITH $raw_trips,
taken AS (SELECT origin_x AS x, origin_y AS y, week_start FROM trips WHERE is_sound AND has_origin)
SELECT box_id, count(week_start) AS trips, count(DISTINCT week_start) AS active_weeks,
    coalesce(count(week_start) / (SELECT (max(week_start) - min(week_start)) / 7 + 1 FROM taken), 0)
        AS avg_per_week
FROM report_boxes LEFT JOIN taken
    ON y BETWEEN south AND north
    AND CASE WHEN west <= east THEN x BETWEEN west AND east
        WHEN west > east THEN x >= west OR x <= east END
GROUP BY box_id
