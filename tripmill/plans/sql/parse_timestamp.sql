WITH $raw_trips
SELECT datetime, ts AS "timestamp" FROM parsed
