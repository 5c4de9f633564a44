lines AS (SELECT * FROM landing_lines),
$csv_terms
