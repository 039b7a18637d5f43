-- uses: name_facts
WITH missing AS (
    SELECT feed, DATE '2024-01-16' + unnest(range(180))::INT AS day
    FROM (SELECT unnest(['Rich', 'Standard', 'Conversion', 'Match']) AS feed)
    EXCEPT
    SELECT feeds[1], file_date FROM handled_files JOIN name_facts ON name = file_name WHERE len(feeds) = 1
)
SELECT feed, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY feed ORDER BY day))::INT AS gap FROM missing)
GROUP BY feed, gap
