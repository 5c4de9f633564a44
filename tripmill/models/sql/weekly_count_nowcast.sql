WITH $raw_trips,
arrivals AS (
    SELECT min(region) AS region, week_start,
        make_timestamp(epoch_us(min(landed_at)))::DATE AS landed_on
    FROM parsed
    WHERE region IS NOT NULL AND is_sound
    GROUP BY origin_coord, destination_coord, datetime, week_start
),
aged AS (SELECT *, max(landed_on) OVER () - week_start AS age FROM arrivals),
open_weeks AS (
    SELECT region, week_start, age, count(*) AS trips
    FROM aged
    WHERE age BETWEEN 0 AND 90
    GROUP BY ALL
),
completed AS (
    SELECT region, week_start, trips, (
        SELECT avg((settled.landed_on - settled.week_start <= open_weeks.age)::INT)
        FROM aged settled
        WHERE settled.age > 90
    ) AS completeness
    FROM open_weeks
)
SELECT *, trips / nullif(completeness, 0) AS expected_trips FROM completed
