WITH $raw_trips
SELECT datetime, year FROM parsed
