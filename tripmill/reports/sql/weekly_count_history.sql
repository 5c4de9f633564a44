WITH $raw_trips,
states AS (
    SELECT year, week_year, day,
        min(min(region)) OVER history AS region, lead(day) OVER history AS next_day
    FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS day FROM parsed)
    GROUP BY origin_coord, destination_coord, datetime, year, week_year, day
    WINDOW history AS (PARTITION BY origin_coord, destination_coord, datetime ORDER BY day)
),
dates AS (
    SELECT DISTINCT region, year, week_year, unnest([day, next_day]) AS valid_from FROM states
),
recounts AS (
    SELECT d.region, d.year, d.week_year, valid_from,
        count(*) FILTER (day <= valid_from AND (next_day IS NULL OR next_day > valid_from))
            AS count_region
    FROM dates d JOIN states s ON s.region = d.region AND s.year IS NOT DISTINCT FROM d.year
        AND s.week_year IS NOT DISTINCT FROM d.week_year
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
),
revisions AS (
    SELECT * FROM recounts
    QUALIFY count_region <> lag(count_region, 1, 0) OVER (
        PARTITION BY region, year, week_year ORDER BY valid_from
    )
)
SELECT region, year, week_year, valid_from,
    lead(valid_from) OVER (PARTITION BY region, year, week_year ORDER BY valid_from) AS valid_to,
    count_region
FROM revisions
