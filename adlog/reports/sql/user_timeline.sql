WITH steps(user_id, feed, feed_rank, event_time, record_id, advertiser_id, event_type_id) AS (
    SELECT lower(user_id), 'Standard', 1, event_date, event_id, advertiser_id, event_type_id FROM standard_store
    UNION ALL
    SELECT lower(user_id), 'Rich', 2, interaction_date, event_id, advertiser_id, event_type_id FROM rich_store
    UNION ALL
    SELECT lower(user_id), 'Conversion', 3, conversion_date, conversion_id, advertiser_id, event_type_id
    FROM conversion_store
)
SELECT user_id, row_number() OVER history AS step_no, feed, event_time, record_id, advertiser_id, event_type_id,
       date_diff('second', lag(event_time) OVER history, event_time) AS gap_seconds
FROM steps
WHERE user_id <> ''
WINDOW history AS (PARTITION BY user_id
                   ORDER BY event_time, feed_rank, event_type_id NULLS FIRST, record_id, advertiser_id NULLS FIRST)
