-- uses: lookup_lines
SELECT file_name,
       CASE WHEN file_name IN (SELECT file_name FROM handled_files) THEN 'handled'
            WHEN table_name IS NULL THEN 'skipped'
            WHEN bool_or(len(cells) <> len(names)) THEN 'rejected'
            ELSE 'loaded' END AS status,
       table_name, count(*) - 1 AS records, min(line_no) FILTER (len(cells) <> len(names)) AS first_bad_line
FROM match_lines LEFT JOIN lookup_lines USING (file_name, line_no)
GROUP BY file_name, table_name
