SELECT adv_table, event_date::DATE AS event_day, 'p' || (event_day + 1) AS partition_name,
       count(*) AS row_count, min(event_date) AS first_time, max(event_date) AS last_time
FROM standard_store
GROUP BY 1, 2
