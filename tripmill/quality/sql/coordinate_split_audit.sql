WITH $raw_trips,
sides AS (
    SELECT feed, 'origin' AS side, origin_coord AS text FROM trips
    UNION ALL SELECT feed, 'destination', destination_coord FROM trips
),
judged AS (
    SELECT *, regexp_full_match(
        lat || ' ' || long || ' ', '([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? ){2}'
    ) AS looks_numeric
    FROM sides LEFT JOIN coordinates USING (text)
)
SELECT feed, side,
    CASE WHEN looks_numeric AND x = TRY_CAST(lat AS DOUBLE) AND y = TRY_CAST(long AS DOUBLE)
            THEN 'agrees'
        WHEN x IS NOT NULL THEN 'garbled'
        WHEN looks_numeric THEN 'false_point'
        ELSE 'no_point' END AS verdict,
    count(*) AS trips
FROM judged
GROUP BY ALL
