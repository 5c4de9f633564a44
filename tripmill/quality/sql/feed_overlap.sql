WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS keys
    FROM (
        SELECT DISTINCT feed, to_json([origin_coord, destination_coord, datetime]) AS key
        FROM trips_raw WHERE feed IS NOT NULL
    )
)
SELECT a.feed AS feed_a, b.feed AS feed_b, a.keys AS keys_a, b.keys AS keys_b,
    count(*) AS shared_keys, count(*) / (a.keys + b.keys - count(*)) AS overlap
FROM held a JOIN held b ON a.key = b.key AND a.feed < b.feed
GROUP BY 1, 2, 3, 4
