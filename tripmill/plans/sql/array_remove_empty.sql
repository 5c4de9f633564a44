SELECT origin_coord, list_filter(pieces, lambda piece: piece <> '') AS stretches
FROM ($regex_split)
