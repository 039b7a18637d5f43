-- uses: valid_fields
SELECT feed, column_name,
       CASE WHEN cleaned = '' THEN 'empty'
            WHEN number = '' THEN 'no_number'
            WHEN rounded NOT BETWEEN lowest AND highest THEN 'clamped'
            WHEN rounded::DECIMAL(38, 19) <> exact OR (exact = 0 AND regexp_matches(number, '^[^eE]*[1-9]'))
                THEN 'rounded'
            WHEN regexp_replace(cleaned, '^ +| +$', '', 'g') <> number THEN 'trailing_text'
            ELSE 'clean' END AS outcome,
       count(*) AS value_count
FROM valid_fields
WHERE places IS NOT NULL
GROUP BY ALL
