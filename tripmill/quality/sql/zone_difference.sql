WITH landing AS (
    SELECT file_path, string_agg(line_text, chr(10) ORDER BY line_no) AS landed
    FROM landing_lines GROUP BY ALL
),
processing AS (
    SELECT file_path, string_agg(line_text, chr(10) ORDER BY line_no) AS staged
    FROM processing_lines GROUP BY ALL
)
SELECT file_path,
    CASE WHEN staged IS NULL THEN 'new' WHEN landed IS NULL THEN 'stale'
        WHEN landed = staged THEN 'same' ELSE 'changed' END AS status,
    strlen(landed) AS landing_bytes, strlen(staged) AS processing_bytes,
    status IN ('new', 'changed') AND starts_with(file_path, 'files/trips/') AS to_copy
FROM landing FULL JOIN processing USING (file_path)
