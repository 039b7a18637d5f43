-- uses: lookup_lines
SELECT table_name, column_no::INT AS column_no, column_name,
       if(column_name LIKE 'ID%', 'INT', 'VARCHAR(255)') AS column_type, source_file
FROM (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM lookup_lines WHERE is_header AND file_name = source_file
)
