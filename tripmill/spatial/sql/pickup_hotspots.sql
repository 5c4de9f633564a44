WITH RECURSIVE $raw_trips,
busy AS (
    SELECT row_number() OVER (ORDER BY origin_cell_x, origin_cell_y) AS id,
        origin_cell_x AS cell_x, origin_cell_y AS cell_y, count(*) AS trips
    FROM trips WHERE has_origin
    GROUP BY origin_cell_x, origin_cell_y
    QUALIFY count(*) >= 3 AND count(*) * 5000 >= sum(count(*)) OVER ()
),
touching AS (
    SELECT a.id AS a_id, b.id AS b_id
    FROM busy a JOIN busy b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reachable AS (
    SELECT id AS member, id AS other FROM busy
    UNION SELECT member, b_id FROM reachable JOIN touching ON a_id = other
),
hotspots AS (SELECT member, min(other) AS leader FROM reachable GROUP BY member)
SELECT m.cell_x, m.cell_y, m.trips, l.cell_x AS hotspot_x, l.cell_y AS hotspot_y,
    count(*) OVER (PARTITION BY leader) AS hotspot_cells,
    (sum(m.trips) OVER (PARTITION BY leader))::BIGINT AS hotspot_trips
FROM hotspots JOIN busy m ON m.id = member JOIN busy l ON l.id = leader
