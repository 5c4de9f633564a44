WITH $raw_trips
SELECT region, origin_coord, destination_coord, datetime, feed, source_file, landed_at,
    CASE WHEN trim(coalesce(region, ''), ' ') = '' THEN 'no_region'
        WHEN ts IS NULL THEN 'no_time'
        WHEN NOT is_sound OR epoch_us(ts) > epoch_us(landed_at) THEN 'bad_clock'
        WHEN NOT has_origin THEN 'bad_origin'
        WHEN NOT has_destination THEN 'bad_destination' END AS reason
FROM parsed
WHERE reason IS NOT NULL
