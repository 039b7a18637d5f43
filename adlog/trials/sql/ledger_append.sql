-- uses: loadable_files
SELECT file_name, ts, false AS is_new FROM handled_files
UNION ALL
SELECT file_name, TIMESTAMP '2024-07-14 06:00:00', true
FROM (
    SELECT file_name FROM loadable_files
    UNION SELECT file_name FROM match_lines
    EXCEPT SELECT file_name FROM handled_files
)
