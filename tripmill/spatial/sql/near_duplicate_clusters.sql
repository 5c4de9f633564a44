WITH RECURSIVE $near_duplicates,
reachable AS (
    SELECT id AS member, id AS other FROM placed
    UNION SELECT member, b_id FROM reachable JOIN near ON a_id = other
),
clusters AS (SELECT member, min(other) AS leader, count(*) AS size FROM reachable GROUP BY member)
SELECT m.origin_coord, m.destination_coord, m.datetime,
    l.origin_coord AS lead_origin_coord, l.destination_coord AS lead_destination_coord,
    l.datetime AS lead_datetime, size AS cluster_size
FROM clusters JOIN placed m ON m.id = member JOIN placed l ON l.id = leader
