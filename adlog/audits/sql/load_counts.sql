-- uses: standard_records
SELECT file_name, adv_table, count(*) AS records, count(*) FILTER (NOT listed) AS unknown_records
FROM standard_records
WHERE pending
GROUP BY ALL
