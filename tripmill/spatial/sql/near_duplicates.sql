$placed_trips,
near AS (
    SELECT a.id AS a_id, b.id AS b_id
    FROM (SELECT *, micros // 60000000 + unnest([-1, 0, 1]) AS span FROM placed) a
    JOIN placed b ON b.micros // 60000000 = a.span
    WHERE abs(a.micros - b.micros) <= 60000000
        AND sqrt((a.ou - b.ou) ^ 2 + (a.ov - b.ov) ^ 2 + (a.ow - b.ow) ^ 2) <= 2 * sin(0.05 / 12742)
        AND sqrt((a.du - b.du) ^ 2 + (a.dv - b.dv) ^ 2 + (a.dw - b.dw) ^ 2) <= 2 * sin(0.05 / 12742)
)
