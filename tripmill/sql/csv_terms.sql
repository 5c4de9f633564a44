-- Headers, records and fields of a line table named `lines`.
line_contents AS (
    SELECT *, regexp_replace(
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r\z', ''
    ) AS content
    FROM lines
),
filled_lines AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1 AS is_header,
        regexp_full_match(file_path, 'files/trips/[^/_.][^/]*\.csv') AS is_trip_file,
        list_transform(
            regexp_extract_all(content || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '\"', '"'), raw), '')
        ) AS fields
    FROM line_contents
    WHERE trim(content, ' ') <> ''
),
headers AS (
    SELECT file_path, fields AS header_fields,
        list_transform(fields, lambda name: lower(trim(coalesce(name, ''), ' '))) AS names,
        list_has_all(names, ['region', 'origin_coord', 'destination_coord', 'datetime'])
            AS has_required,
        len(list_distinct(names)) < len(names) AS has_double
    FROM filled_lines
    WHERE is_header
),
records AS (SELECT * FROM filled_lines WHERE NOT is_header),
trip_records AS (
    SELECT string_split(file_path, '/')[-1] AS source_file,
        fields[1] AS region, fields[2] AS origin_coord, fields[3] AS destination_coord,
        fields[4] AS datetime, fields[5] AS feed
    FROM records
    WHERE is_trip_file
)
