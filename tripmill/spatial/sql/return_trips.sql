WITH $placed_trips,
taken AS (SELECT * FROM placed WHERE length_km > 0.5)
SELECT a.origin_coord, a.destination_coord, a.datetime,
    b.origin_coord AS return_origin_coord, b.destination_coord AS return_destination_coord,
    b.datetime AS return_datetime, (b.micros - a.micros) / 60e6 AS minutes_later
FROM (SELECT *, micros // 43200000000 + unnest([0, 1]) AS span FROM taken) a
JOIN taken b ON b.micros // 43200000000 = a.span
WHERE b.micros - a.micros BETWEEN 1 AND 43200000000
    AND sqrt((a.du - b.ou) ^ 2 + (a.dv - b.ov) ^ 2 + (a.dw - b.ow) ^ 2) <= 2 * sin(0.25 / 12742)
    AND sqrt((a.ou - b.du) ^ 2 + (a.ov - b.dv) ^ 2 + (a.ow - b.dw) ^ 2) <= 2 * sin(0.25 / 12742)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.id) = 1
