-- Times, points and trips of a relation named `reports`. All times are UTC without a zone.
time_fields AS (
    SELECT *, regexp_extract(
        datetime,
        '^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?):(\d\d?)'
            || '(?::(\d\d?)(?:\.(\d*))?(?:Z|([+-])(\d\d):(\d\d))?)?)?)?)?[\s\v]*\z',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
    ) AS f
    FROM reports
),
timed AS (
    SELECT * EXCLUDE (f),
        CASE WHEN f.y <> '' AND ('0' || f.h)::INT < 24
                AND ('0' || f.mi)::INT < 60 AND ('0' || f.s)::INT < 60 THEN
            TRY_CAST(
                concat_ws('-', f.y, if(f.mo = '', '1', f.mo), if(f.d = '', '1', f.d)) AS DATE
            )::TIMESTAMP
            + to_seconds(('0' || f.h)::INT * 3600 + ('0' || f.mi)::INT * 60 + ('0' || f.s)::INT)
            + to_microseconds(rpad(f.fraction, 6, '0')::INT)
            - to_minutes(
                if(f.sign = '-', -1, 1) * (('0' || f.zone_h)::INT * 60 + ('0' || f.zone_mi)::INT)
            )
        END AS ts
    FROM time_fields
),
coordinate_texts AS (
    SELECT origin_coord AS text FROM reports UNION SELECT destination_coord FROM reports
),
coordinate_fields AS (
    SELECT text,
        regexp_extract(
            text,
            '(?i)^[\s\v]*point[\s\v]*\([\s\v]*([-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?)'
                || '[\s\v]+([-+]?(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?)[\s\v]*\)[\s\v]*\z',
            ['x', 'y']
        ) AS point,
        string_split(
            translate(
                regexp_replace(
                    regexp_replace(text, '^[A-Za-z]+|[A-Za-z]+\z', '', 'g'), '[A-Za-z]+', ',', 'g'
                ),
                '()', ''
            ),
            ' '
        ) AS pieces
    FROM coordinate_texts
),
coordinates AS (
    SELECT text, pieces[2] AS lat, pieces[3] AS long,
        TRY_CAST(point.x AS DOUBLE) AS x, TRY_CAST(point.y AS DOUBLE) AS y,
        coalesce(abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0), false) AS is_position,
        floor(if(is_position, x, NULL) * 100)::INT AS cell_x,
        floor(if(is_position, y, NULL) * 100)::INT AS cell_y
    FROM coordinate_fields
),
parsed AS (
    SELECT timed.*,
        year(ts)::INT AS year, weekofyear(ts)::INT AS week_year,
        date_trunc('week', ts)::DATE AS week_start,
        coalesce(year(ts) BETWEEN 2000 AND 2029, false) AS is_sound,
        o.lat AS origin_lat, o.long AS origin_long, o.x AS origin_x, o.y AS origin_y,
        o.cell_x AS origin_cell_x, o.cell_y AS origin_cell_y,
        d.lat AS destination_lat, d.long AS destination_long,
        d.x AS destination_x, d.y AS destination_y,
        d.cell_x AS destination_cell_x, d.cell_y AS destination_cell_y,
        coalesce(o.is_position, false) AS has_origin,
        coalesce(d.is_position, false) AS has_destination,
        CASE WHEN o.is_position AND d.is_position THEN 2 * 6371 * asin(least(1, sqrt(
            sin(radians(d.y - o.y) / 2) ^ 2
            + cos(radians(o.y)) * cos(radians(d.y)) * sin(radians(d.x - o.x) / 2) ^ 2
        ))) END AS length_km
    FROM timed
    LEFT JOIN coordinates o ON o.text = origin_coord
    LEFT JOIN coordinates d ON d.text = destination_coord
),
trips AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY origin_coord, destination_coord, datetime
        ORDER BY region NULLS LAST, feed NULLS LAST
    ) = 1
)
