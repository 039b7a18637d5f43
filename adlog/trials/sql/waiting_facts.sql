-- uses: standard_records, conversion_records, rich_records
-- The usable records of the next load, each with its loader's key.
SELECT 'Standard' AS feed, file_name, line_no, adv_table AS table_name, event_id AS record_id, event_date AS event_time,
       site_id::VARCHAR AS site_id, lower(user_id) AS user_id, [adv_table, lower(event_id), event_date::VARCHAR] AS key
FROM standard_records WHERE pending
UNION ALL SELECT 'Conversion', file_name, line_no, 'MM_Conversion', conversion_id, conversion_date,
                 site_id, lower(user_id), [lower(conversion_id)]
FROM conversion_records WHERE pending
UNION ALL SELECT 'Rich', file_name, line_no, 'MM_Rich', event_id, interaction_date,
                 site_id, lower(user_id), [lower(event_id), lower(user_id), interaction_date::VARCHAR]
FROM rich_records WHERE pending
