WITH reports AS ($all_reports),
$trip_terms,
kept AS (
    SELECT min(region) AS region, year, week_year,
        coalesce(year = 2020 AND week_year BETWEEN 10 AND 22, false) AS rebuilt
    FROM parsed
    WHERE is_old OR rebuilt
    GROUP BY origin_coord, destination_coord, datetime, year, week_year
)
SELECT region, year, week_year, count(*) AS trips, rebuilt FROM kept GROUP BY ALL
