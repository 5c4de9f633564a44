WITH $raw_trips,
steps AS (
    SELECT feed, lag(ts) OVER (PARTITION BY feed ORDER BY ts) AS last_seen, ts AS next_seen
    FROM parsed WHERE is_sound AND feed IS NOT NULL
)
SELECT *, (epoch_us(next_seen) - epoch_us(last_seen)) / 3600e6 AS gap_hours
FROM steps
WHERE gap_hours > 24
