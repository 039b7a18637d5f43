-- The rows of the three stores, each with its loader's key.
SELECT 'Standard' AS feed, adv_table AS table_name, event_date AS event_time, lower(user_id) AS user_id,
       [adv_table, lower(event_id), event_date::VARCHAR] AS key
FROM standard_store
UNION ALL SELECT 'Conversion', 'MM_Conversion', conversion_date, lower(user_id), [lower(conversion_id)]
FROM conversion_store
UNION ALL SELECT 'Rich', 'MM_Rich', interaction_date, lower(user_id),
                 [lower(event_id), lower(user_id), interaction_date::VARCHAR]
FROM rich_store
