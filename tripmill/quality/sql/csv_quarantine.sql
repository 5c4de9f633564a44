WITH $landed_files
SELECT file_path, line_no,
    CASE WHEN fields IS NOT DISTINCT FROM header_fields THEN 'repeated_header'
        WHEN len(fields) < len(header_fields) THEN 'too_few_fields'
        WHEN len(fields) > len(header_fields) THEN 'too_many_fields' END AS reason,
    len(fields)::INT AS field_count, line_text
FROM records JOIN headers USING (file_path)
WHERE is_trip_file AND reason IS NOT NULL
