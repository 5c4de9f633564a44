WITH $raw_trips,
feeds AS (
    SELECT feed, count(*) AS n,
        list_sort(list((make_timestamp(epoch_us(landed_at))::DATE - ts::DATE)::INT)) AS lags
    FROM parsed WHERE is_sound GROUP BY ALL
)
SELECT feed, n AS row_count, len(list_filter(lags, lambda days: days > 1)) AS late_rows,
    lags[(n * 50 + 99) // 100] AS median_days, lags[(n * 95 + 99) // 100] AS p95_days,
    lags[(n * 99 + 99) // 100] AS p99_days, lags[n] AS max_days
FROM feeds
