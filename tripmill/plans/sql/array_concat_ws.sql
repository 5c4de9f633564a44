SELECT origin_coord, coalesce(array_to_string(stretches, ','), '') AS without_words
FROM ($array_remove_empty)
