-- uses: record_verdicts
SELECT feed, file_name, coalesce(reason, 'passed') AS verdict, count(*) AS records, min(line_no) AS first_line
FROM record_verdicts
GROUP BY ALL
