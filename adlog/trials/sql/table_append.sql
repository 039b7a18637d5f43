SELECT 'MM_Conversion' AS table_name, conversion_date::DATE AS event_day, count(*) AS row_count
FROM conversion_store
GROUP BY ALL
UNION ALL
SELECT 'MM_Rich', interaction_date::DATE, count(*) FROM rich_store GROUP BY ALL
