-- uses: standard_records, conversion_records, rich_records
-- The usable records of the next load: whether their key is stored, and their place among its records.
WITH keyed AS (
    SELECT 'Standard' AS feed, file_name, line_no, [adv_table, lower(event_id), event_date::VARCHAR] AS key
    FROM standard_records WHERE pending
    UNION ALL SELECT 'Conversion', file_name, line_no, [lower(conversion_id)] FROM conversion_records WHERE pending
    UNION ALL SELECT 'Rich', file_name, line_no, [lower(event_id), lower(user_id), interaction_date::VARCHAR]
    FROM rich_records WHERE pending
), stored AS (
    SELECT 'Standard' AS feed, [adv_table, lower(event_id), event_date::VARCHAR] AS key FROM standard_store
    UNION SELECT 'Conversion', [lower(conversion_id)] FROM conversion_store
    UNION SELECT 'Rich', [lower(event_id), lower(user_id), interaction_date::VARCHAR] FROM rich_store
)
SELECT feed, file_name, line_no, stored.key IS NOT NULL AS is_stored,
       row_number() OVER (PARTITION BY feed, keyed.key ORDER BY file_name, line_no) AS place
FROM keyed LEFT JOIN stored USING (feed, key)
