-- uses: event_fields, record_verdicts
-- The fields of usable records, with each step from cleaned text to stored value.
WITH leading_numbers AS (
    SELECT *,
           regexp_extract(cleaned, '^ *([+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?)', 1) AS number,
           try_cast(number AS DOUBLE) AS roughly
    FROM event_fields JOIN record_verdicts USING (feed, file_name, line_no)
    WHERE reason IS NULL
), exact_numbers AS (
    SELECT *,
           CASE WHEN places IS NULL OR number = '' OR abs(roughly) < 1e-18 THEN '0'
                WHEN roughly IS NULL OR abs(roughly) > 1e17 THEN if(number LIKE '-%', '-1e17', '1e17')
                ELSE number END::DECIMAL(38, 19) AS exact
    FROM leading_numbers
)
SELECT *,
       if(places = 0, round(exact)::DECIMAL(38, 4), round(exact, 4)) AS rounded,
       CASE WHEN places IS NOT NULL THEN least(greatest(rounded, lowest), highest)::VARCHAR
            WHEN width = 36 THEN regexp_replace(cleaned[:36], ' +$', '')
            ELSE cleaned[:width] END AS stored
FROM exact_numbers
