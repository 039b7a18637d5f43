-- uses: lookup_lines
SELECT file_name, line_no, cells FROM lookup_lines WHERE NOT is_header
