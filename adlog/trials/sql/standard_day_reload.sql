-- uses: standard_records
SELECT adv_table, event_date::DATE AS event_day,
       count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after
FROM (
    SELECT adv_table, event_id, event_date, true AS was,
           event_date::DATE NOT BETWEEN '2024-05-30' AND '2024-06-05' AS stays
    FROM standard_store
    UNION ALL
    SELECT DISTINCT adv_table, lower(event_id), event_date, false, true
    FROM standard_records
    WHERE contains(file_name, 'Standard') AND event_day BETWEEN '2024-05-30' AND '2024-06-05'
)
GROUP BY ALL
