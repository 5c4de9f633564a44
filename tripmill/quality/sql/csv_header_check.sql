WITH $landed_files
SELECT file_path,
    CASE WHEN names IS NULL THEN 'empty'
        WHEN NOT has_required THEN 'missing_required'
        WHEN has_double THEN 'duplicate_name'
        WHEN names = ['region', 'origin_coord', 'destination_coord', 'datetime', 'feed'] THEN 'ok'
        WHEN len(names) = 5 AND list_contains(names, 'feed') THEN 'reordered'
        ELSE 'other_columns' END AS status,
    coalesce(len(names), 0)::INT AS column_count,
    (SELECT count(*) FROM records WHERE records.file_path = files.file_path) AS record_count
FROM (SELECT DISTINCT file_path FROM lines WHERE file_path LIKE '%.csv') files
LEFT JOIN headers USING (file_path)
