WITH $raw_trips
$derived_columns
