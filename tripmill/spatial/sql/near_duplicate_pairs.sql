WITH $near_duplicates
SELECT a.origin_coord AS a_origin_coord, a.destination_coord AS a_destination_coord,
    a.datetime AS a_datetime,
    b.origin_coord AS b_origin_coord, b.destination_coord AS b_destination_coord,
    b.datetime AS b_datetime,
    abs(a.micros - b.micros) / 1e6 AS seconds_apart
FROM near JOIN placed a ON a.id = a_id JOIN placed b ON b.id = b_id
WHERE (a.origin_coord, a.destination_coord, a.datetime)
    < (b.origin_coord, b.destination_coord, b.datetime)
