WITH reports AS ($all_reports),
$trip_terms,
earlier AS (
    SELECT min(region) AS region, year, week_year FROM parsed WHERE is_old
    GROUP BY origin_coord, destination_coord, datetime, year, week_year
)
SELECT region, year, week_year,
    (
        SELECT count(*) FROM earlier e
        WHERE e.region = t.region AND e.year IS NOT DISTINCT FROM t.year
            AND e.week_year IS NOT DISTINCT FROM t.week_year
    ) AS count_before,
    count(region) AS count_region
FROM trips t
GROUP BY region, year, week_year
