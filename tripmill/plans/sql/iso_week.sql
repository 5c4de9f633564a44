WITH $raw_trips
SELECT datetime, week_year FROM parsed
