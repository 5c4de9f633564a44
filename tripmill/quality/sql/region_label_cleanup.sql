WITH $raw_trips,
known AS (
    SELECT region AS name, region AS proper_region, 'name' AS kind FROM service_regions
    UNION ALL SELECT unnest(aliases), region, 'alias' FROM service_regions
),
labels AS (
    SELECT region AS raw_region, count(*) AS trips FROM trips WHERE region IS NOT NULL GROUP BY ALL
)
SELECT raw_region, proper_region, coalesce(kind, 'none') AS matched_by, trips
FROM labels LEFT JOIN known
    ON regexp_replace(trim(lower(nfc_normalize(raw_region)), ' '), ' +', ' ', 'g')
        = regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g')
QUALIFY row_number() OVER (PARTITION BY raw_region ORDER BY kind = 'alias', proper_region) = 1
