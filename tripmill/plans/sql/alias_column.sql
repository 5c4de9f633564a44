WITH $raw_trips
SELECT year AS calendar_year, week_year AS iso_week,
    origin_lat AS origin_longitude, origin_long AS origin_latitude
FROM parsed
