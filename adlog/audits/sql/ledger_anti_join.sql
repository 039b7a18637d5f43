SELECT *
FROM (
    SELECT file_name, 'deliveries' AS found_in FROM deliveries
    UNION SELECT file_name, 'match_lines' FROM match_lines
    UNION SELECT file_name, 'standard_lines' FROM standard_lines
    UNION SELECT file_name, 'conversion_lines' FROM conversion_lines
    UNION SELECT file_name, 'rich_lines' FROM rich_lines
)
WHERE file_name NOT IN (SELECT file_name FROM handled_files)
