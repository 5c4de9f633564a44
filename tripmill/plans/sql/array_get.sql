SELECT origin_coord, pieces[2] AS second_piece, pieces[3] AS third_piece FROM ($delimiter_split)
