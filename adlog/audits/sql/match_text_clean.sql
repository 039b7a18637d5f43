SELECT file_name, line_no, line,
       regexp_replace(if(line_no = min(line_no) OVER (PARTITION BY file_name),
                         regexp_replace(line, '^\x{FEFF}', ''), line), '\r$|"|\x{2122}', '', 'g') AS cleaned
FROM match_lines
QUALIFY cleaned <> line
