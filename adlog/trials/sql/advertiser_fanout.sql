-- uses: standard_records
SELECT adv_table, count(*) AS row_count, count(DISTINCT event_day) AS days,
       count(DISTINCT advertiser_id) AS advertisers
FROM (
    FROM standard_records
    WHERE pending
    QUALIFY row_number() OVER (PARTITION BY adv_table, lower(event_id), event_date ORDER BY file_name, line_no) = 1
)
GROUP BY ALL
