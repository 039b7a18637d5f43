SELECT interaction_date::DATE AS event_day, 'p' || (event_day + 1) AS partition_name,
       count(*) AS row_count, min(interaction_date) AS first_time, max(interaction_date) AS last_time
FROM rich_store
GROUP BY 1
