-- The lines of the lookup files that wait to be loaded, with their cells and their table's first header.
WITH lines AS (
    SELECT file_name, line_no,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           split_part(split_part(replace(file_name, 'MM_CLD_Match_', ''), 'MatchFile', 1), 'Matchfile', 1)
               AS table_name,
           regexp_replace(line, '\r$|"|\x{2122}', '', 'g') AS cleaned,
           string_split(if(is_header AND starts_with(line, chr(65279)), cleaned[2:], cleaned), ',') AS cells
    FROM match_lines
    WHERE file_name LIKE 'MM%' AND NOT contains(file_name, 'CityMatchFile')
      AND file_name NOT IN (SELECT file_name FROM handled_files)
)
SELECT *, first_value(cells) OVER in_order AS names, first_value(file_name) OVER in_order AS source_file
FROM lines
WINDOW in_order AS (PARTITION BY table_name ORDER BY file_name, line_no)
