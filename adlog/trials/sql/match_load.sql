-- uses: lookup_lines, match_file_status
WITH cells AS (
    SELECT file_name, line_no, table_name,
           unnest(cells) AS cell, unnest(names) AS name, generate_subscripts(cells, 1) AS place
    FROM lookup_lines
    WHERE NOT is_header AND file_name IN (SELECT file_name FROM match_file_status WHERE status = 'loaded')
), numbers AS (
    SELECT *,
           regexp_extract(cell, '^ *([+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?)', 1) AS number,
           try_cast(number AS DOUBLE) AS roughly,
           CASE WHEN number = '' OR abs(roughly) < 1e-18 THEN '0'
                WHEN roughly IS NULL OR abs(roughly) > 1e17 THEN if(number LIKE '-%', '-1e17', '1e17')
                ELSE number END::DECIMAL(38, 19) AS exact
    FROM cells
)
SELECT file_name, line_no, table_name,
       list(if(name LIKE 'ID%', least(greatest(round(exact), -2147483648), 2147483647)::INT::VARCHAR, cell[:255])
            ORDER BY place) AS cells
FROM numbers
GROUP BY ALL
