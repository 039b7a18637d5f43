-- uses: valid_fields
SELECT feed, column_name, cleaned AS sent, stored::DECIMAL(19, 4) AS stored, count(*) AS records
FROM valid_fields
WHERE places IS NOT NULL
GROUP BY ALL
