WITH $raw_trips,
held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS keys
    FROM (
        SELECT DISTINCT source_file, to_json([origin_coord, destination_coord, datetime]) AS key
        FROM parsed WHERE has_origin AND is_sound
    )
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.keys AS keys_a, b.keys AS keys_b,
    count(*) AS shared_keys, count(*) / least(a.keys, b.keys) AS containment
FROM held a JOIN held b ON a.key = b.key AND a.source_file < b.source_file
GROUP BY 1, 2, 3, 4
HAVING containment >= 0.5
