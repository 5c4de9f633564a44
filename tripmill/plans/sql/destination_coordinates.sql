WITH $raw_trips
SELECT destination_coord, destination_lat, destination_long FROM parsed
