-- `id` numbers the trips by time, then key. Their ends are points (u, v, w) on the unit sphere, and
-- two such points lie d km apart on the surface if their chord is 2 * sin(d / 12742).
$raw_trips,
placed AS (
    SELECT row_number() OVER (ORDER BY ts, origin_coord, destination_coord, datetime) AS id,
        origin_coord, destination_coord, datetime, epoch_us(ts) AS micros, length_km,
        cos(radians(origin_y)) * cos(radians(origin_x)) AS ou,
        cos(radians(origin_y)) * sin(radians(origin_x)) AS ov,
        sin(radians(origin_y)) AS ow,
        cos(radians(destination_y)) * cos(radians(destination_x)) AS du,
        cos(radians(destination_y)) * sin(radians(destination_x)) AS dv,
        sin(radians(destination_y)) AS dw
    FROM trips WHERE is_sound AND has_origin AND has_destination
)
