-- Every line of the three feeds, with its fields and the names in its file's header.
WITH lines AS (
    SELECT 'Standard' AS feed, * FROM standard_lines
    UNION ALL SELECT 'Conversion', * FROM conversion_lines
    UNION ALL SELECT 'Rich', * FROM rich_lines
)
SELECT *,
       line_no = min(line_no) OVER file AS is_header,
       regexp_replace(regexp_replace(arg_min(line, line_no) OVER file, '\r$', ''), '^\x{FEFF}', '') AS header,
       string_split(header, ',') AS names,
       string_split(regexp_replace(line, '\r$', ''), ',') AS fields
FROM lines
WINDOW file AS (PARTITION BY feed, file_name)
