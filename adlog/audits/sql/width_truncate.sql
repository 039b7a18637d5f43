-- uses: valid_fields
SELECT feed, column_name, cleaned AS sent, cleaned[:width] AS stored, count(*) AS records
FROM valid_fields
WHERE length(cleaned) > width
GROUP BY ALL
