WITH reports AS ($dedup_by_key),
$trip_terms
$derived_columns
