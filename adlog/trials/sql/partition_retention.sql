SELECT adv_table, event_date::DATE AS event_day, event_day + 1 < DATE '2024-01-16' AS expired,
       count(*) AS rows_before, if(expired, 0, count(*)) AS rows_after
FROM standard_store
GROUP BY 1, 2
