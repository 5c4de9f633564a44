WITH $raw_trips,
weeks AS (
    SELECT feed, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week_start,
        count(*) AS row_count,
        count(*) - count(*) FILTER (
            trim(region, ' ') <> '' AND is_sound AND epoch_us(ts) <= epoch_us(landed_at)
            AND has_origin AND has_destination
        ) AS rejected_rows
    FROM parsed
    GROUP BY 1, 2
),
compared AS (
    SELECT *, sum(rejected_rows) OVER earlier / sum(row_count) OVER earlier AS usual_share
    FROM weeks
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(
    rejected_rows > usual_share * row_count + 4 * sqrt(usual_share * row_count + 1), false
) AS is_worse
FROM compared
