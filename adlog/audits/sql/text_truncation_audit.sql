-- uses: valid_fields
SELECT feed, column_name, max(length(cleaned)) AS max_length,
       count(*) FILTER (length(cleaned) > width) AS cut_values,
       count(DISTINCT cleaned) AS distinct_before, count(DISTINCT cleaned[:width]) AS distinct_after
FROM valid_fields
WHERE width IS NOT NULL
GROUP BY ALL
