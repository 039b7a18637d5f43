-- uses: match_load
SELECT table_name, m.cells[1] AS lookup_id,
       last(m.cells ORDER BY m.file_name, line_no) AS cells, max(m.file_name) AS file_name,
       count(*) AS versions, count(DISTINCT m.cells) > 1 AS changed
FROM match_load m
GROUP BY 1, 2
