$curate_trips
